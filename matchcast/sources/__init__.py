"""Readers and writers for the raw feeds and the tables the jobs produce."""
