"""Weather forecast queries."""
