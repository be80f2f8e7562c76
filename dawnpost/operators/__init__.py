"""DataFrame transformations that neither read the system clock nor write output tables."""
