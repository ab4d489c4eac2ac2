"""General-purpose DataFrame operations that handle large inputs and data skew."""
