"""Query plan helpers that keep order-dependent operations parallel under heavy key skew."""
