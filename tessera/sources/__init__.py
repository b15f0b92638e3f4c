"""Readers for tile tables, image folders and bookkeeping tables."""
