"""Pipelines and reports over the feed's tables."""
