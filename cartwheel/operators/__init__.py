"""DataFrame-to-DataFrame operators: features, candidates, model, metrics."""
