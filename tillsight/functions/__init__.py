"""Scalar column expressions for text, record fields, timestamps, ratios and masking."""
