"""Operators for preparing language-model training data at corpus scale."""

from feira.functions.workers import ship_by_value

ship_by_value(__name__)
