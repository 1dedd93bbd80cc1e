"""End-to-end batch jobs.

Each job takes input DataFrames and an output directory, writes a new version there and returns its main result, read
back from storage. All jobs are safe to rerun after an interruption.
"""
