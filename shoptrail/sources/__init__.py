"""Input readers, output writers, and shared storage for intermediate tables."""
