"""Models that are trained on sales or ratings, persisted, and loaded for scoring."""
