"""Training data preparation and the decision-tree classifier."""
