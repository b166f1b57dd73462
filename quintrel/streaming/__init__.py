"""Structured Streaming jobs.

Each job processes the files that have arrived since its last run and then stops, so a scheduler controls how often
it runs. Its checkpoint and tables are stored under one output directory. Late events are never dropped; they
update the rows they affect.
"""
