"""Operators that prepare text, conversations and embeddings for training language models.

Unless documented otherwise, an operator preserves every input row and column and adds its own columns.
These replace input columns of the same name, as ``withColumn`` does; no other column names are reserved.
"""
