"""Batch jobs that move laps from the timing source through bronze and silver to gold."""
