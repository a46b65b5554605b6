"""Prediction, forecasting and zone clustering models trained on service requests."""
