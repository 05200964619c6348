r"""Pre-tokenization for byte-level BPE: splits texts into the words within which merges apply.

Words are the matches of the standard byte-level pre-tokenizer regex:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Matching is vectorized over all bytes of a batch, using the transitions between character classes.
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa

from aislewise.llm.batches import unflatten_bytes, flatten_bytes

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_words(texts: pa.Array, reserved: Collection[bytes] = ()) -> pa.ListArray:
    """Split valid UTF-8 texts into words, treating each `reserved` token as a single word."""
    data, starts = flatten_bytes(texts)
    offsets = np.append(starts, len(data))
    classes = _classify_bytes(data)
    spans = _find_reserved_spans(data, offsets, reserved)
    is_hard_boundary = np.zeros(len(data) + 1, bool)
    is_hard_boundary[offsets] = is_hard_boundary[
        [pos for span in spans for pos in span]
    ] = True
    is_boundary = is_hard_boundary.copy()
    is_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word; an ASCII space becomes its prefix.
    last_ws = np.flatnonzero(
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_hard_boundary[1:-1]
    )
    is_boundary[last_ws[data[last_ws] == ord(" ")] + 1] = False
    while (is_continuation_byte := data[last_ws] >> 6 == 2).any():
        last_ws -= is_continuation_byte
    is_boundary[last_ws] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for step, byte in enumerate(suffix, 1):
            matches = matches[~is_hard_boundary[matches + step]]
            matches = matches[data[matches + step] == byte]
        is_boundary[matches + 1], is_boundary[matches + 1 + len(suffix)] = False, True

    for start, end in spans:
        is_boundary[start + 1 : end] = False
    word_starts = np.flatnonzero(is_boundary[:-1])
    list_offsets = np.searchsorted(word_starts, offsets).astype(np.int32)
    return pa.ListArray.from_arrays(list_offsets, unflatten_bytes(data, word_starts))


def _find_reserved_spans(
    data: np.ndarray, offsets: np.ndarray, reserved: Collection[bytes]
) -> list[tuple[int, int]]:
    """Return the byte spans of reserved tokens in each text, using leftmost-longest matching."""
    if not reserved:
        return []
    pattern = re.compile(
        b"|".join(map(re.escape, sorted(reserved, key=len, reverse=True)))
    )
    text_spans = pairwise(offsets.tolist())
    return [
        match.span()
        for span in text_spans
        for match in pattern.finditer(data.data, *span)
    ]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Label each byte with the class of the character it belongs to."""
    classes = np.array(
        [_classify_code_point(byte % 128) for byte in range(256)], np.uint8
    )[data]
    is_multibyte = data >= 128
    code_points = np.frombuffer(
        data[is_multibyte].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    distinct = np.unique(code_points)
    class_lookup = np.array(
        [_classify_code_point(point) for point in distinct.tolist()], np.uint8
    )
    lengths = 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    classes[is_multibyte] = np.repeat(
        class_lookup[np.searchsorted(distinct, code_points)], lengths
    )
    return classes


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point by probing `tokenizers`, since classes vary by Unicode version."""
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    matches = (
        label
        for label, text in probes.items()
        if len(pre_tokenize(text + chr(code_point))) == 1
    )
    return next(matches, _SPACE)
