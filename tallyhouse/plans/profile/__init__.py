"""Data profiling: distributions, outliers, correlations and sketch-based approximations."""
