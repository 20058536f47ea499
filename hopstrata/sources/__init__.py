"""Readers for the web feed, raw files and raw tables."""
