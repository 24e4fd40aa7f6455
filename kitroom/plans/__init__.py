"""Batch jobs. Each takes a session and folders, does its writes, and returns its result."""
