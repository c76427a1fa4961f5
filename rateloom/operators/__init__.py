"""DataFrame transformations keyed by series."""
