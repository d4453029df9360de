"""Readers and writers: the input tables, the raw JSON feeds and the dated lake."""
