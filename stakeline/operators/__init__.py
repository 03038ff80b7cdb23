"""DataFrame transformations that build the panel from landed data."""
