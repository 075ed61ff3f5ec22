"""The cleaning run and the folder-reading jobs built from the operators."""
