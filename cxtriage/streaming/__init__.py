"""Structured Streaming jobs: continuous scoring, examined state and the live dashboard.

Each job uses the same transforms as its batch counterpart, keeps its
checkpoint outside the data folders, and writes its sinks idempotently so
that a restart neither loses nor repeats rows.
"""
