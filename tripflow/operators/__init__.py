"""Relational building blocks: joins, deduplication, top-k, unions, checks and table upkeep."""
