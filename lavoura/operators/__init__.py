"""Reusable DataFrame operators: market measures, competition, place summaries, spatial join."""
