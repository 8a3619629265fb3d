"""Forecasting and regression models."""
