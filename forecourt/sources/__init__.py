"""Readers and writers for the input tables, the CSV landing folder and the stored Parquet tables."""
