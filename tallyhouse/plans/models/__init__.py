"""Models that support purchasing decisions: discounts, segments, risk, demand and order sizes."""
