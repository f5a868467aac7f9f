"""Labelled image datasets, batch scoring and data-parallel training."""
