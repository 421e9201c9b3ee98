"""Machine learning jobs that use warehouse data to infer what the catalogue and rules lack."""
