"""Readers that load tables, folders and file contents into DataFrames."""
