"""Readers for tables, landed lines, lexicons, corpora and feature files."""
