"""Word-level features for sequence tagging: word shape, length and cue words."""

import re
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallymart.llm.crf import SequenceBatch
from tallymart.llm.words import (
    WordBatch,
    from_utf8_buffers,
    lengths_to_offsets,
    to_utf8_buffers,
)

# Context words that often appear next to PII or a non-sensitive number, grouped by category.
CUES = {
    "title": (
        "mr",
        "mrs",
        "ms",
        "miss",
        "dr",
        "prof",
        "herr",
        "frau",
        "mme",
        "sr",
        "sra",
    ),
    "street": ("street", "avenue", "road", "lane", "boulevard", "drive"),
    "phone": ("phone", "tel", "telephone", "mobile", "fax", "call"),
    "secret": ("token", "password", "passwd", "secret", "key", "api_key", "bearer"),
    "number": ("version", "order", "invoice", "isbn", "commit", "checksum"),
}
CUE_WORDS = [word for words in CUES.values() for word in words]
CUE_HINTS = [category for category, words in CUES.items() for _ in words]

# Shape encoding: "a" for lowercase and non-ASCII characters, "A" for uppercase, "0" for digits.
SHAPE_BYTES = np.arange(256, dtype=np.uint8)
SHAPE_BYTES[[*ascii_lowercase.encode(), *range(0x80, 0x100)]] = ord("a")
SHAPE_BYTES[list(ascii_uppercase.encode())] = ord("A")
SHAPE_BYTES[list(digits.encode())] = ord("0")

# The only leading and trailing punctuation that is informative as a feature.
OPENING_MARKS = '+("'
CLOSING_MARKS = ".,:=)"

LENGTH_BUCKET_BOUNDS = (8, 16, 32)
MAX_DIGITS = 20


def build_line_sequences(texts: pa.Array, words: WordBatch) -> SequenceBatch:
    """Build one word sequence per line of text."""
    line_breaks = np.searchsorted(
        words.starts, np.flatnonzero(to_utf8_buffers(texts)[0] == ord("\n"))
    )
    type_ids, features = _word_types(words.vocabulary)
    return SequenceBatch(
        np.union1d(words.bounds, line_breaks), type_ids[words.ids], features
    )


def shape_features(
    shape: str, length_bucket: int, digit_count: int, cue_category: str
) -> list[str]:
    """Return the features for a word shape whose consecutive repeats are already collapsed."""
    shape = (
        re.sub(r"[aA0]{4,}", "x", shape)
        if digit_count
        else re.sub(r"[aA]{3,}", "aA", shape)
    )
    core = shape.strip(punctuation)
    symbols = sorted(set(core) - {"a", "A"})
    features = [
        f"core {core}",
        *(f"holds {symbol}" for symbol in symbols or ["only letters"]),
    ]
    features += [
        f"opens {symbol}" for symbol in OPENING_MARKS if shape.startswith(symbol)
    ]
    features += [
        f"closes {symbol}" for symbol in CLOSING_MARKS if shape.endswith(symbol)
    ]
    if digit_count:
        has_letters = any(letter in core for letter in "aAx")
        features += (
            [f"mixed {length_bucket}"]
            if has_letters
            else [f"{digit_count} digits as {core}"]
        )
    if cue_category:
        features += [f"cue {cue_category}", f"cue {cue_category} as {core}"]
    return features


def _word_types(vocabulary: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
    """Return each word's type id and each type's features. There are far fewer types than words."""
    data, offsets = to_utf8_buffers(vocabulary)
    symbols = SHAPE_BYTES[data]
    is_run_start = symbols != np.roll(symbols, 1)
    is_run_start[offsets[:-1]] = True
    shapes = from_utf8_buffers(
        symbols[is_run_start], lengths_to_offsets(is_run_start)[offsets]
    ).dictionary_encode()
    normalized = pc.ascii_trim(
        pc.ascii_lower(vocabulary.cast(pa.large_string())), punctuation
    )
    attributes = (
        shapes.indices.to_numpy(),
        np.searchsorted(LENGTH_BUCKET_BOUNDS, np.diff(offsets), "right"),
        np.minimum(
            np.diff(lengths_to_offsets(symbols == ord("0"))[offsets]), MAX_DIGITS
        ),
        pc.index_in(normalized, pa.array(CUE_WORDS))
        .fill_null(len(CUE_WORDS))
        .to_numpy(),
    )
    dims = (
        len(shapes.dictionary) + 1,
        len(LENGTH_BUCKET_BOUNDS) + 1,
        MAX_DIGITS + 1,
        len(CUE_WORDS) + 1,
    )
    type_keys, type_ids = np.unique(
        np.ravel_multi_index(attributes, dims), return_inverse=True
    )
    shape_values = shapes.dictionary.to_pylist()
    cue_categories = [*CUE_HINTS, ""]
    features = [
        shape_features(
            shape_values[shape_id].decode(),
            length_bucket,
            digit_count,
            cue_categories[cue_id],
        )
        for shape_id, length_bucket, digit_count, cue_id in zip(
            *np.unravel_index(type_keys, dims)
        )
    ]
    return type_ids, features
