"""Fitted models: the rating regression tree, its tuning, k-means
segmentation and error metrics."""
