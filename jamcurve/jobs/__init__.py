"""Batch jobs that maintain stored tables without overwriting or deleting data."""
