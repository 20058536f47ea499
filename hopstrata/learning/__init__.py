"""Imputation, clustering and forecasting models for the directory."""
