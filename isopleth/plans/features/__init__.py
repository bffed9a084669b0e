"""Model inputs: train/test splits, preprocessing and feature engineering."""
