"""Preparation of text corpora for language-model training, at the scale of a Spark cluster."""
