"""Read and write web archives (WARC 1.1) as DataFrames with one row per payload chunk."""
