"""Fill-in-the-middle (FIM) transformation of training texts (Bavarian et al., 2022).

Each text is split at two unit boundaries, and the middle span is moved to the end:

    psm    <P>prefix<S>suffix<M>middle
    spm    <S>suffix<P>prefix<M>middle

All random values are derived from a hash of the seed and the document id, so reruns and retries are
deterministic. Each task stores a batch's boundaries in one `BoundarySet`, which maps unit indices
to byte offsets. Only the offsets are returned to Spark, which slices and concatenates the bytes.
No shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import astuple, dataclass
from functools import reduce
from itertools import permutations, product
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    conv,
    length,
    lit,
    sha2,
    substr,
    substring,
    substring_index,
    when,
)

from aislewise.functions import ColumnOrName, as_column
from aislewise.llm.batches import flatten_bytes
from aislewise.llm.boundaries import BoundarySet
from aislewise.llm.text import or_empty

# Segment order for each FIM format.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Predicates for whether a byte starts a new unit, given the previous byte.
UNITS: dict[str, Callable[[np.ndarray, np.ndarray], np.ndarray]] = {
    "character": lambda _, byte: byte >> 6 != 2,
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "line": lambda prev_byte, _: prev_byte == ord("\n"),
}


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that mark the start of each segment. None may overlap itself or another."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = astuple(self)
        has_substring = any(token in other for token, other in permutations(tokens, 2))
        pairs = product(tokens, repeat=2)
        if has_substring or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(
                "sentinels that overlap could not be told from the text around them"
            )


def fill_in_middle(
    docs: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    unit: str = "character",
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Return `doc_id`, `n_units`, `form`, `prefix_chars`, `middle_chars` and `output` for each row.

    About `percent` of the texts are transformed, and `spm_percent` of those use the suffix-first
    format. A `unit` is a code point, a line, or a word with its trailing whitespace. A split can
    fall on any boundary, including the start and end of the text, so segments may be empty.

    The remaining texts have form 'plain' and are returned unchanged, with null lengths. Texts that
    contain a sentinel are always plain, as are null and empty texts, whose output is empty.
    Duplicate ids get the same random values, and a null id is treated as the empty string. A very
    long text needs a few times its size in memory.
    """
    if unit not in UNITS:
        raise ValueError(f"unit must be one of {', '.join(UNITS)}, got {unit!r}")
    digest = sha2(concat(lit(f"{seed}:"), or_empty(col("doc_id").cast("string"))), 256)
    df = docs.select("doc_id", or_empty("text").alias("text"), digest.alias("digest"))
    rands = [
        conv(substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]

    text = col("text")
    text_bytes = col("text").cast("binary")
    has_sentinel = reduce(or_, map(text.contains, astuple(sentinels)))
    form = (
        when((text == "") | (rands[2] % 100 >= percent) | has_sentinel, "plain")
        .when(rands[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
    )
    df = df.withColumns(
        {
            "form": form,
            "cuts": _choose_split_offsets(text_bytes, rands[0], rands[1], unit),
        }
    )

    middle_start = col("cuts.first")
    middle_end = col("cuts.second")
    segments = {
        "prefix": substring(text_bytes, 1, middle_start).cast("string"),
        "middle": substring(
            text_bytes, middle_start + 1, middle_end - middle_start
        ).cast("string"),
        "suffix": substr(text_bytes, middle_end + 1).cast("string"),
    }
    output = text
    for form_name, order in FORMS.items():
        tagged_segments = (
            concat(lit(getattr(sentinels, name)), segments[name]) for name in order
        )
        output = when(col("form") == form_name, concat(*tagged_segments)).otherwise(
            output
        )
    length_cols = (
        when(col("form") != "plain", length(segments[name]).cast("long")).alias(
            f"{name}_chars"
        )
        for name in ("prefix", "middle")
    )
    return df.select(
        "doc_id", "cuts.n_units", "form", *length_cols, output.alias("output")
    )


def restore_original_text(
    output: ColumnOrName = "output",
    form: ColumnOrName = "form",
    sentinels: Sentinels = Sentinels(),
) -> Column:
    """Reconstruct the input text of `fill_in_middle` from its output and form columns."""
    text = as_column(output)
    for form_name, order in FORMS.items():
        first, second, third = (getattr(sentinels, name) for name in order)
        extracted = (
            substring_index(substring_index(output, second, 1), first, -1),
            substring_index(substring_index(output, third, 1), second, -1),
            substring_index(output, third, -1),
        )
        segments = dict(zip(order, extracted))
        restored = concat(segments["prefix"], segments["middle"], segments["suffix"])
        text = when(as_column(form) == form_name, restored).otherwise(text)
    return text


def _choose_split_offsets(
    text_bytes: Column, rand_a: Column, rand_b: Column, unit: str
) -> Column:
    """Return the unit count and the byte offsets of the `first` and `second` sampled boundaries."""

    @arrow_udf("n_units long, first int, second int")
    def compute_offsets(
        texts: pa.Array, rands_a: pa.Array, rands_b: pa.Array
    ) -> pa.Array:
        flat_bytes, starts = flatten_bytes(texts)
        text_offsets = np.append(starts, len(flat_bytes))
        is_boundary = np.zeros(len(flat_bytes) + 1, bool)
        is_boundary[1:-1] = UNITS[unit](flat_bytes[:-1], flat_bytes[1:])
        is_boundary[text_offsets] = True
        boundaries = BoundarySet.of(is_boundary)

        ranks = boundaries.rank(text_offsets)
        unit_counts = np.diff(ranks)
        split_indices = np.sort(
            np.stack([rands_a.to_numpy(), rands_b.to_numpy()]) % (unit_counts + 1),
            axis=0,
        )
        split_offsets = (
            boundaries.select((ranks[:-1] + split_indices).ravel()).reshape(2, -1)
            - starts
        )
        fields = [unit_counts, *split_offsets.astype(np.int32)]
        return pa.StructArray.from_arrays(fields, ["n_units", "first", "second"])

    return compute_offsets(text_bytes, rand_a, rand_b)
