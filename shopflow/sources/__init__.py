"""Readers for the action log, its dimensions, job conditions and the ad topic."""
