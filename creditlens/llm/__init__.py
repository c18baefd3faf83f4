"""Operators that prepare text corpora, embeddings and conversations for training language models."""
