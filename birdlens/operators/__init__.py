"""DataFrame-level operators: filters, de-duplication, Bloom filters, patch
merging, metrics and request handling."""
