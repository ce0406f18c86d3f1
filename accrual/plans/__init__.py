"""End-to-end jobs (with reads, writes and logging) and the named queries."""
