"""Text corpus preprocessing for language model training.

Each operator is a module of DataFrame transformations, and ``jobs`` applies them to a directory of tables.
Nothing else in the library imports this subpackage.
"""
