"""Structured Streaming jobs over the attendance feed, the task edit log and BOQ uploads."""
