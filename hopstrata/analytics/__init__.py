"""Analytics beyond the standard reports: shares, chains, maps and approximate aggregations."""
