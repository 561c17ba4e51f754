"""Batch jobs: each takes input and output paths, runs its steps and validates its output."""
