"""Readers and writers for trip datasets, CSV files, the SQL catalog and job state."""
