"""Train, evaluate and save the classifier that predicts bridge openings within 30 minutes."""
