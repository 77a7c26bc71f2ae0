"""Prediction, forecasting, clustering and anomaly detection models for trip data."""
