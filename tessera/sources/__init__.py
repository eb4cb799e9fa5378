"""Readers and writers: Parquet tables, CSV exports and reports, text corpora, workbooks."""
