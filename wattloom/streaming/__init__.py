"""Structured Streaming jobs that process data that has arrived since their last run and then stop."""
