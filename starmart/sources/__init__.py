"""Readers and writers: raw catalogue tables, Parquet layers, tab-separated dumps,
CSV reports and relational sinks."""
