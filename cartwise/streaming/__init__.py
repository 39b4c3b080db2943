"""Incremental jobs: streamed order lines and orders, and monthly upserts.

Each job lands micro-batches idempotently (a batch's folder is overwritten on
replay) and keeps its source offsets in a checkpoint folder, so a restart
after a stop resumes without losing or double-counting rows.
"""
