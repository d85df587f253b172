"""Structured Streaming jobs: sliding hashtag counts and a live slot-criticality table."""
