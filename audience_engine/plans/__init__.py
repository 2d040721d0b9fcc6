"""Jobs composed from the operators: features, populations, tags, lists,
audiences, measurement, analyses and the propensity model."""
