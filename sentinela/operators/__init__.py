"""DataFrame-to-DataFrame operators: cleaning, aggregation, ordering and sequences."""
