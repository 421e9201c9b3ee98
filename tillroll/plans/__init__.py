"""Batch jobs for cleaning, staging, modelling, merging, reporting and validation."""
