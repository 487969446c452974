"""Passenger parsing, logistic regression, metrics and validation schemes."""
