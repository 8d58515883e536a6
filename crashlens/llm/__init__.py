"""Operators for language-model training data: text, embeddings and web pages at corpus scale."""
