"""DataFrame-to-DataFrame operators: cleaning, aggregation, combining, profiling, statistics."""
