"""Structured Streaming jobs.

Each job takes streaming DataFrames and a `Store`, and returns the started query. When restarted on the same store, it
resumes from its checkpoint. Flights can arrive months late and must still be counted, so no job uses a watermark;
state is keyed by route, by airport and hour, or by aircraft rather than by flight.
"""
