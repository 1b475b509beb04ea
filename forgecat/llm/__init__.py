"""Operators for preparing language-model training data, on top of Spark.

Nothing else in the library imports this subpackage."""
