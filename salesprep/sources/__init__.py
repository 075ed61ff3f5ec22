"""Readers with declared schemas and writers for snapshots, logs and layouts."""
