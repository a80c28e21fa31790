"""Whole billing jobs assembled from the operators, and one entry per report."""
