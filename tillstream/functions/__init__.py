"""Column expressions shared by all jobs: text, time and JSON payloads."""
