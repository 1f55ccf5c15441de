"""Models fitted on full DataFrames: regression, classification, clustering and PCA."""
