"""Readers and writers: landed input tables, the raw JSON zone and the curated table store."""
