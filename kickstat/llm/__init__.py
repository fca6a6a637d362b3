"""Training-data operators: tokenizing, deduplicating, scoring, sharding and cleaning text corpora."""
