"""Health metrics for topic logs and their consumers."""
