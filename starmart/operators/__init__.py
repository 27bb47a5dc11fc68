"""DataFrame transformations. Missing numeric values must be null, not NaN."""
