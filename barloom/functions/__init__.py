"""Building blocks for the operators: expressions, windows, skew-aware joins, ranks and series."""
