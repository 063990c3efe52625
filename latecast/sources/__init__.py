"""Data input and output: input tables, CSV files, the table store and scratch storage."""
