"""Readers for monthly trip files, CSV seeds, JSON documents and paged API responses."""
