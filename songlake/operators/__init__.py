"""DataFrame operators: dimension builders, reports, sequences, sketches, merges and models."""
