"""Features, training, scoring and run records for the Gold regression model."""
