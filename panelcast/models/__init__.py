"""Forecasters: seasonal naive, global trees, per-series and window models."""
