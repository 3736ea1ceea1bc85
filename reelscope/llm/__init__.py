"""Operators that prepare documents and conversations for training language models."""
