"""Fare, duration and demand models trained on silver and gold tables."""
