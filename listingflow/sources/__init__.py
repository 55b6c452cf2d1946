"""Readers and writers for tables, CSV files, images, feature blocks and job outputs."""
