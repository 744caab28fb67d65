"""Individual workflow steps, run in isolation to show how each transforms the data."""
