"""Classifiers, cross-validation and grid searches.

A classifier is a function `(examples, folds) -> DataFrame`. For each given fold, it fits on all other training folds
and returns `(id, fold, label, prediction, score)` for the rows of that fold. Holdout evaluation and cross-validation
therefore take a single call, and a classifier can share passes over the data between fits. `score` ranks rows by how
likely they are to belong to a class other than 0.
"""
