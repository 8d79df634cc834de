"""Readers and writers for tables, input files, documents and job outputs."""
