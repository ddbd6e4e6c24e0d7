"""Forecasting models, trained and applied on the executors."""
