"""Column expressions for document text. Words are delimited by ASCII whitespace."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    greatest,
    lit,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from aislewise.functions import ColumnOrName

WORD = r"[^\x20\x09-\x0D]+"
STRETCH_CHARS = 2**16

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_WORD_END = f"(?<={_NOT_SPACE})(?={_SPACE})"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once rather than once per element inside a lambda."""
    return transform(array(value), lambda bound: body(bound))[0]


def or_empty(text: ColumnOrName) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: ColumnOrName) -> Column:
    return or_empty(text).cast("binary")


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def words(text: ColumnOrName) -> Column:
    return regexp_extract_all(or_empty(text), lit(WORD), 0)


def split_word_chunks(text: ColumnOrName, ahead: int = 0) -> Column:
    """Split text at word boundaries into structs of chunk text (`own`) and lookahead words (`ahead`).

    An array of words takes over ten times the text's size on the heap, so long texts are best
    tokenized one chunk at a time. The chunks concatenate to the original text, and only the last
    one may contain no words.
    """
    text = or_empty(text)
    chunk_pattern = f"{_SPACE}*+.{{0,{STRETCH_CHARS}}}+{_NOT_SPACE}*+"
    pattern = lit(
        f"(?s)(?=.){chunk_pattern}(?=((?:{_SPACE}++{_NOT_SPACE}++){{0,{ahead}}}))"
    )

    def make_chunk(chunk_text: Column, ahead: Column) -> Column:
        return struct(chunk_text.alias("own"), ahead.alias("ahead"))

    chunks = zip_with(
        *(regexp_extract_all(text, pattern, group) for group in (0, 1)), make_chunk
    )
    single_chunk = array(make_chunk(text, lit("")))
    return when(octet_length(text) > STRETCH_CHARS, chunks).otherwise(single_chunk)


def split_line_chunks(text: ColumnOrName) -> Column:
    """Split text into chunks of whole lines."""
    return regexp_extract_all(
        or_empty(text), lit(f"(?s).{{1,{STRETCH_CHARS}}}+[^\\n]*+"), 0
    )


def word_count(text: ColumnOrName) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        split_word_chunks(text),
        zero,
        lambda acc, chunk: acc + size(words(chunk["own"])),
    )


def first_words(text: ColumnOrName, count: Column) -> Column:
    """Truncate text after its `count`-th word, preserving whitespace."""

    def make_accumulator(remaining: Column, parts: Column) -> Column:
        return struct(greatest(remaining, lit(0)).alias("left"), parts.alias("taken"))

    def take_words(acc: Column, chunk: Column) -> Column:
        remaining, chunk_text = acc["left"], chunk["own"]
        prefix = array_join(F.slice(split(chunk_text, _WORD_END), 1, remaining), "")
        return make_accumulator(
            remaining - size(words(chunk_text)), concat(acc["taken"], array(prefix))
        )

    initial = make_accumulator(count.cast("int"), array(lit("")))
    return array_join(
        aggregate(split_word_chunks(text), initial, take_words)["taken"], ""
    )


def indices(count: Column) -> Column:
    """Return 0 to `count` - 1, or an empty array where `sequence` would count backwards."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def shingle(tokens: Column, start: Column, length: int) -> Column:
    """Join up to `length` tokens with spaces, beginning at the zero-based index `start`."""
    return concat_ws(" ", F.slice(tokens, start + 1, length))
