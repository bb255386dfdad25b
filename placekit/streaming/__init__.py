"""Structured Streaming jobs that keep a workspace up to date as data arrives."""
