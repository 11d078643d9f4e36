"""Jobs: read the stored tables from a folder, run operators, write results."""
