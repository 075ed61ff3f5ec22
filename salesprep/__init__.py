"""salesprep: clean, audit and report on retail invoice lines with Spark.

The package is a set of DataFrame -> DataFrame operators built from native
Spark expressions, grouped as:

- ``salesprep.functions``: column expressions shared by every step (tolerant
  parsing of the raw text columns, transaction labels, filled customers).
- ``salesprep.sources``: readers with declared schemas and the writers used
  for snapshots, logs, clustered layouts and published runs.
- ``salesprep.operators``: profiling, cleaning, audited updates, return
  matching, pricing, reports, analytics and sketches.
- ``salesprep.plans``: the end-to-end cleaning run and the jobs that read a
  folder of tables and answer one question each.
- ``salesprep.streaming``: Structured Streaming versions of the landing jobs.
"""

__version__ = "0.1.0"
