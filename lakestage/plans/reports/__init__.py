"""Derive subsidiaries, assets and ownership from decoded company report tables."""
