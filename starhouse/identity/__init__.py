"""Identity resolution for duplicate customer records that exact deduplication misses."""
