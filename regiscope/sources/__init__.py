"""Readers for the registry inputs: Parquet tables, CSV files and saved census replies."""
