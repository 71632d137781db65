"""Operators that turn raw pages, documents and chat logs into training data for language models."""
