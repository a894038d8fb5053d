"""Batch jobs: each takes a warehouse and its inputs, writes tables and files, and returns a `Outcome`."""
