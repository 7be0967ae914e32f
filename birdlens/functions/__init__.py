"""Column-level functions: parsing, keyword matching, time buckets, sentiment."""
