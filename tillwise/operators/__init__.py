"""DataFrame transformations. They persist only their own intermediate results."""
