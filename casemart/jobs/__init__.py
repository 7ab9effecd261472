"""Batch jobs that write tables.

Each job has an entry point that takes its directories, and a `(spark, data_dir)` query function
that runs the job in a new working directory and returns the stored output.
"""
