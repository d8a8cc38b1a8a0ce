"""Readers and writers: parquet tables, CSV uploads, LIBSVM lines and spreadsheet cells."""
