"""Readers for object tables, text folders and bucket listings."""
