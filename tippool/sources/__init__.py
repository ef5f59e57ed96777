"""Readers for stored tables, delivered CSV files and fetched spreadsheet tabs."""
