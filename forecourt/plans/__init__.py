"""Batch jobs. Each takes a session and paths, publishes its results and returns the main one."""
