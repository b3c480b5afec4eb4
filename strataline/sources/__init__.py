"""Readers and writers for tables, delivery folders and job outputs."""
