"""Reusable column expressions: text cleaning, number readers, dates and lookups."""
