"""Cleaning, reporting and fare modelling of metered cab trips on Apache Spark."""

from meterdeck.functions.rules import Limits
from meterdeck.operators.cleaning import clean_trips

__all__ = ["Limits", "clean_trips"]
