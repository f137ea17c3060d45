"""Feature selection, model evaluation and model comparison."""
