"""Batch jobs that read input directories and write output directories, run from the CLI."""
