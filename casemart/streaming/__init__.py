"""Structured Streaming jobs.

Each job takes an input folder, an output folder and a state folder. It processes all available data
in bounded micro-batches and, on restart, resumes from the checkpoint in the state folder.
"""
