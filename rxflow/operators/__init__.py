"""DataFrame-to-DataFrame steps: cleaning, imputation, ranking, aggregation and joins."""
