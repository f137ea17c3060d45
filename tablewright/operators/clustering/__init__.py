"""K-means clustering and cluster evaluation."""
