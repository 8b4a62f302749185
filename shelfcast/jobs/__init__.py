"""Batch jobs that read stored data and publish new versions of it."""
