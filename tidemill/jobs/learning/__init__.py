"""Machine learning jobs on sample points and feature vectors. Inputs with non-finite values are skipped."""
