"""DataFrame transformations. Operators return a DataFrame and do not write output tables."""
