"""Structured Streaming jobs: the sessions table and daily session counts from the clickstream."""
