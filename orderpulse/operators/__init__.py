"""Transformations that take and return DataFrames, independent of where tables are stored."""
