"""DataFrame -> DataFrame transforms. None of them reads, writes, caches or collects."""
