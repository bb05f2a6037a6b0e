"""DataFrame-in, DataFrame-out operators: measures, aggregates, comparisons, captures, quality, history."""
