"""Readers and writers: CSV, workbooks, SQLite, stored HTML pages, Parquet layouts."""
