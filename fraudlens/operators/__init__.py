"""Transformations from DataFrames to DataFrames or fitted models."""
