"""Whole jobs (read, compute, write, report) and the query catalog."""
