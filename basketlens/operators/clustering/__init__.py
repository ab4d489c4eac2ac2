"""Customer segmentation: K-means, DBSCAN, cluster quality metrics and model selection."""
