"""Incremental upkeep: loaders and running figures that survive restarts."""
