"""Ranked movie recommendations per user and the similarity measures they are based on."""
