"""Readers and writers: typed edge tables, raw edge text and path text."""
