"""DataFrame-to-DataFrame transformations. Operators write only scratch data."""
