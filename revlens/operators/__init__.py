"""DataFrame-in, DataFrame-out operators over review tables."""
