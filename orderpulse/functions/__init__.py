"""Row-level column expressions used by the operators."""
