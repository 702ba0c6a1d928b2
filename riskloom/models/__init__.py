"""Fitted models: boosted trees for value-at-risk, their registry and validation, and text models."""
