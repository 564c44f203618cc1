"""Model evaluation and hyperparameter tuning."""
