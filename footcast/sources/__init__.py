"""Readers and writers for tables, CSV files and small documents on any Hadoop file system."""
