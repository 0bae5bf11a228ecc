"""Batch jobs that modify a store. Each job commits all of its table changes atomically."""
