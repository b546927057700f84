"""End-to-end pipeline from the landing folder to the staging tables."""
