"""Readers for input tables and for CSV files and workbooks in a landing area."""
