"""Reusable analytic operators that work on any DataFrame."""
