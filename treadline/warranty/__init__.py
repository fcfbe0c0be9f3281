"""Warranty claim analytics: costs, origins and predictors."""
