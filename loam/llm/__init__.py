"""Operators for preparing language-model training data.

Each module holds one operator with its own general interface; ``queries``
applies the operators to the stored tables.
"""
