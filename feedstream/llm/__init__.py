"""Operators that prepare text for training language models, and the corpus
reports built on them.  Nothing else in the package imports this folder."""
