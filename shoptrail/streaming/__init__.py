"""Structured Streaming jobs that incrementally update leaderboards, counts, features and predictions."""
