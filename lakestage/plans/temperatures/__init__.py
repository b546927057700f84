"""Warehouse temperature pipelines, from raw records to time series and models."""
