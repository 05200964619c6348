"""Tokenization and word counts.

Text is split on every ASCII whitespace character, matching `pyspark.ml.feature.Tokenizer`:
punctuation and leading or inner empty tokens are kept, and trailing empty tokens are dropped.
Unlike that transformer, these expressions run in generated code and propagate nulls.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    regexp_replace,
    rtrim,
    sha2,
    split,
    unhex,
    when,
)

from aislewise.functions import ColumnOrName, as_column


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or only ASCII whitespace; null for null text."""
    return ~as_column(text).rlike(r"\S")


def _split_on_whitespace(text: Column, lower: bool) -> Column:
    # Splitting on a single literal character bypasses the regex engine, so it is faster to
    # normalize the other, rarer separators to spaces first.
    normalized = rtrim(regexp_replace(text, r"[\t-\r]", " "))
    token_array = split(F.lower(normalized) if lower else normalized, " ")
    return when((text != "") & is_blank(text), array()).otherwise(token_array)


def tokens(text: ColumnOrName = "reviewText") -> Column:
    """Split into lowercase tokens. Empty text yields one empty token, whitespace-only text none."""
    return _split_on_whitespace(as_column(text), lower=True)


def word_count(text: ColumnOrName = "reviewText") -> Column:
    """Count the `tokens` without the cost of lowercasing them."""
    return array_size(_split_on_whitespace(as_column(text), lower=False)).cast("bigint")


def words(text: ColumnOrName = "reviewText") -> Column:
    """Return the non-empty `tokens`."""
    return array_remove(tokens(text), "")


def terms(text: ColumnOrName = "reviewText") -> Column:
    """Extract lowercase alphanumeric terms, so that models treat "Great!" as "great"."""
    return array_remove(split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def fingerprint(text: ColumnOrName = "reviewText") -> Column:
    """Return the text's 32-byte SHA-256 digest, to reduce shuffle size in equality comparisons."""
    return unhex(sha2(text, 256))
