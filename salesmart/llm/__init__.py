"""Operators that turn raw text into training data: filters, duplicates, tokens and scores."""
