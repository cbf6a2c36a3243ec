"""Readers for tables, streams and the JDBC fence catalogue."""
