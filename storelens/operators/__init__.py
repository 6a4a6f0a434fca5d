"""Relational jobs over the review tables, one module per subject."""
