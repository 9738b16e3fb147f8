"""Structured Streaming jobs. Each reads an input directory and resumes from its state directory."""
