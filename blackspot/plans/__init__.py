"""Batch jobs that read stored data, chain operators and write layers, reports and maps."""
