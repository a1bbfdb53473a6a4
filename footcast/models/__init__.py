"""Forecasting and descriptive models."""
