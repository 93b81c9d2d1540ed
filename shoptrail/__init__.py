"""Leaderboards, buyer demographics and repeat-buyer prediction from a marketplace's user activity log."""
