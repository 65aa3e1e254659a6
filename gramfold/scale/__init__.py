"""Join, ranking and iteration helpers that handle data skew."""
