"""Operators that turn raw text, vectors and conversations into training data."""
