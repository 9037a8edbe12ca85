"""Readers and writers: delivered tables, snapshot files and stored job tables."""
