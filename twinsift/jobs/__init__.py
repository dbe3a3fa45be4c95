"""Batch jobs for loading data, running checks and maintaining stored tables. All can be rerun after an interruption."""
