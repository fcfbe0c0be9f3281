"""Text corpus preparation for training: filtering, deduplication, tokenization, packing and sharding."""
