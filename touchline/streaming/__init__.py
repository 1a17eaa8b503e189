"""Structured Streaming versions of the intake, insert-only load and live reports."""
