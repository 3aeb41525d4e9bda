"""DataFrame operators: features, encoding, segmentation, models, reports."""
