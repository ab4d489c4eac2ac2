"""Sales metrics, chart data and rankings."""
