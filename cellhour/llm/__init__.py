"""Operators that prepare text, conversations and embeddings for model training.

Each module holds one operator with its general interface, and next to it the
job that applies the operator to a folder of tables.
"""
