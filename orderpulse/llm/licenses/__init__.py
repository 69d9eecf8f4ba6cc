"""Detect license tags and notices in text and score how much they restrict reuse."""
