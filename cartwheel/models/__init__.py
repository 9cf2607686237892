"""Models trained on historical shop data. Predictions are made for a final holdout period."""
