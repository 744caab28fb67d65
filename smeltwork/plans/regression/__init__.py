"""Linear models on the gold layer: coefficient estimates, diagnostics, trends over time and predictions."""
