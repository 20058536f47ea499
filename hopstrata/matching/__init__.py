"""Brewery entity resolution: duplicate detection in the directory and linkage to external lists."""
