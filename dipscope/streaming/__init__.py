"""Structured Streaming jobs that update tables, totals and alerts as data arrives."""
