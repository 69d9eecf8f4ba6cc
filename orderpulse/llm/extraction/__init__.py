"""Main content extraction from web pages, based on text and punctuation ratios along tag paths."""
