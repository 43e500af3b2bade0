"""Readers and writers: Parquet tables, CSV, spreadsheets, JSON exports and workflow files."""
