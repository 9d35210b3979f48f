"""Readers: stored tables, landed raw files, saved catalog pages."""
