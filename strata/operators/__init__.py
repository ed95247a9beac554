"""Transforms from DataFrame to DataFrame. None of them runs an action."""
