"""LLM training data preparation, from web archives to packed token sequences.

Operators are DataFrame transformations; ``queries`` applies them to named tables. Nothing else in
the library depends on this subpackage.
"""
