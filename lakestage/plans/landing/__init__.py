"""Inspect files in the landing folder and route them to the raw zone."""
