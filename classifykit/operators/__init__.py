"""DataFrame operators: cleaning, encoding, splitting, models, k-NN, metrics and profiling."""
