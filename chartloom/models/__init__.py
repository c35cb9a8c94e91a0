"""Model training and inference on full tables. Only size-checked model parameters are collected from the cluster."""
