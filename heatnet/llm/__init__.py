"""Operators for preparing text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames;
``queries`` applies them to a folder of input tables.  Nothing else in the
library imports this subpackage.
"""
