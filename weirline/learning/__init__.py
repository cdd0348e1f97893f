"""Models trained on recorded traffic to impute missing categories, predict failure risk and cluster errors."""
