"""Fit models on historical uploads and loads to predict future ones."""
