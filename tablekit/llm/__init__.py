"""Operators that turn crawled or collected text into training data for language models."""
