"""Structured Streaming jobs: file ingest, running counts, quote collection and scoring.

Every stream writes each micro-batch attempt into its own folder and reads
one finished attempt per batch, so a restart from the checkpoint re-runs an
unfinished batch without duplicating rows and without deleting anything.
"""
