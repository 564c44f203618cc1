"""Trend smoothing for series of any length."""
