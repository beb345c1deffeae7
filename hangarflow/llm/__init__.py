"""Operators that turn raw document tables into language-model training data."""
