"""Batch jobs. Each takes a session and a data folder, and a target if it stores tables."""
