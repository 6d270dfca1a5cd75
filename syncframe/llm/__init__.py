"""Operators that prepare documents, embeddings and labels as language-model training data."""
