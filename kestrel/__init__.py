"""Classification analytics on Spark: profile, clean, featurise, train, evaluate and score."""
