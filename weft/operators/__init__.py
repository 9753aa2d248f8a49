"""Operators on DataFrames: row operations, numeric views, training and scoring."""
