"""Scoring, segmentation, recommendation and forecasting models trained on the shop's data."""
