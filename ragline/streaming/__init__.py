"""Refresh events read as a stream: one quality run per table and day."""
