"""K-means clustering on arbitrary numeric columns, with metrics to evaluate and explain the clusters."""
