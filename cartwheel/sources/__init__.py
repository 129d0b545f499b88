"""Readers and writers: the lake, the catalog export, the warehouse, topics."""
