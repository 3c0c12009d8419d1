"""Structured Streaming jobs. Each maintains its tables in one folder and resumes from there after a restart."""
