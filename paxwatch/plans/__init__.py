"""Batch jobs that read a source, chain operators and write tables."""
