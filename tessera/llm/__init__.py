"""Preparing text, vectors, web addresses and conversations for language-model training."""
