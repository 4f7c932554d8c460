"""Classifier training, calibration, persistence and inference."""
