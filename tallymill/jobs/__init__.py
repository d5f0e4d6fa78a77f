"""Batch jobs that read input paths, log summaries and write results."""
