"""Structured Streaming jobs over the ad topic."""
