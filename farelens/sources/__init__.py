"""Readers and writers for ride-sharing tables, CSV files, export folders and result tables."""
