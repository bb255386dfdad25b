"""Scalar transformations and checks, implemented as Spark column expressions."""
