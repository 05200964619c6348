"""Text corpus preprocessing for language model training.

Operators read only their documented columns; extra columns are ignored or passed through,
regardless of name. Null text is treated as empty, and empty input produces empty output.
Nothing else in the library depends on this package.
"""
