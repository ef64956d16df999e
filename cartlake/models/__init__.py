"""Prediction, segmentation, forecasting and recommendation models, trained and scored on the cluster."""
