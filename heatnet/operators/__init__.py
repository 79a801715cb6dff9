"""Distributed building blocks: spatial joins, connected components, ids, shortest paths."""
