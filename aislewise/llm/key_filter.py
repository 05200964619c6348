"""A Bloom filter, in plain SQL, that drops non-matching rows before a join's shuffle.

Most steps modify a small share of the documents, but still too many to broadcast their keys. The
filter uses two bytes per key, capped at `MAX_FILTER_BYTES`. It only pre-filters the input of the
exact join, so a saturated filter hurts performance but never changes the result.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    get,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

MAX_FILTER_BYTES = 2**25

# Each key sets a few bits in a single 64-bit word, so a lookup reads the filter only once.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_KEYS_THAT_FILL_A_WORD = 32


def may_match(keys: DataFrame) -> Column:
    """Return a predicate that is true for rows in the staged `keys`, with about 0.5% false positives.

    Filtered rows must have the same column names and types as `keys`. If there are enough keys to
    saturate the filter, the predicate is always true.
    """
    num_keys = keys.count()
    num_words = min(num_keys // _KEYS_PER_WORD + 1, MAX_FILTER_BYTES // 8)
    if num_keys > _KEYS_THAT_FILL_A_WORD * num_words:
        return lit(True)
    key_hash = xxhash64(*keys.columns)
    one = lit(1).cast("long")
    word_index = pmod(key_hash, lit(num_words)).cast("int")
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    nonzero_words = (
        keys.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits")).toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    bloom_filter = keys.sparkSession.createDataFrame(
        pa.table({"words": [words]})
    ).scalar()
    return zeroifnull(get(bloom_filter, word_index)).bitwiseAND(mask) == mask
