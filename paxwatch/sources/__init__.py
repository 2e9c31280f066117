"""Readers for Parquet tables, ZIP archives, folders of CSV files and delivery tables."""
