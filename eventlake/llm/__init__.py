"""Jobs that turn a raw document corpus into training data: scoring, filtering, deduplication, mixing and sharding."""
