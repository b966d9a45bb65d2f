"""Operators that prepare text for language-model training.

Each module holds one operator over a table of documents (or conversations):
deduplication, filtering, scanning, encoding and packing.  ``jobs`` runs them
over whole tables.  Nothing else in the package imports this subpackage.
"""
