"""Streaming jobs that incrementally update result tables, handling late and duplicate rows."""
