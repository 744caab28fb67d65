"""Tabular pipeline from landed measurement CSVs through bronze, silver and gold to statistics and quality reports."""
