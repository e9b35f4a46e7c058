"""Batch jobs that fetch, load, merge, audit and publish warehouse data."""
