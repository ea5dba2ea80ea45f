"""Structured Streaming jobs for landing directories, the live trip feed and corrections."""
