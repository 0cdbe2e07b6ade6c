"""DataFrame transformations that depend on column names, but not on specific tables or paths."""
