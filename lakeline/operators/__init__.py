"""DataFrame-to-DataFrame operators: typing, validation, deduplication, merging, metrics."""
