"""Duplicate checks and reports. Each takes DataFrames and returns a DataFrame without modifying its inputs."""
