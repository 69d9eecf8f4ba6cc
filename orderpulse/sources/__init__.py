"""Data sources and sinks: table schemas, sales files, tenant databases and result tables."""
