"""Graph operators: pure DataFrame -> DataFrame functions."""
