"""Operators for preparing language-model training data: filtering, near duplicates, packing, scoring and more."""
