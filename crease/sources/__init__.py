"""Readers and writers: stored tables, landed CSV files and output sinks."""
