"""Feature engineering for ads, built by applying operators to columns of the ads tables."""
