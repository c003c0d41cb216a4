"""Quality rules that filter out short or repetitive documents. No shuffle is required."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    length,
    lit,
    regexp_count,
    regexp_replace,
    size,
    split,
)

from tallymart.llm.frames import unwrap_rows, wrap_rows
from tallymart.llm.suffix_array import find_maximal_repeats, merge_spans
from tallymart.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    to_list_array,
    map_text_batches,
    split_words,
    to_struct_array,
    text_or_empty,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"

REPETITION_FIELDS = {
    "n_words": "long",
    "n_repeat_words": "long",
    "longest_repeat": "long",
    "repeat_spans": "array<struct<start: long, end: long>>",
}


@dataclass(frozen=True)
class RepetitionLimits:
    """Thresholds for the repetition filter.

    A repeat is a sequence of at least ``min_repeat`` words that occurs more than once in a text.
    A document passes if it has at least ``min_words`` words, repeats cover at most
    ``max_covered_percent`` of them, and no repeat is longer than ``max_repeat`` words.
    """

    min_words: int = 20
    min_repeat: int = 8
    max_covered_percent: int = 30
    max_repeat: int = 200

    def __post_init__(self):
        if self.min_repeat < 1:
            raise ValueError("min_repeat must be at least 1")


def with_repetition(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Add ``n_words``, ``n_repeat_words``, ``longest_repeat``, ``repeat_spans`` and ``kept``.

    Spans are zero-based, end-exclusive word ranges covered by repeats, including first occurrences.
    Null, empty or blank texts have no words or spans, and long texts are not truncated. Limits are
    inclusive. Rows are evaluated independently, so duplicate rows get the same result and IDs are
    ignored. Other columns are preserved unless they share a name with an output column.
    """
    return unwrap_rows(
        _evaluate_repetition_rules(docs, limits), *REPETITION_FIELDS, "kept"
    )


def drop_repetitive(
    docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()
) -> DataFrame:
    """Return the rows that :func:`with_repetition` marks as ``kept``, with columns unchanged."""
    return unwrap_rows(_evaluate_repetition_rules(docs, limits).filter("kept"))


def word_char_count(text: Column | str = "text") -> Column:
    """Count the non-whitespace code points."""
    return length(regexp_replace(text_or_empty(text), WHITESPACE_PATTERN, "")).cast(
        "long"
    )


def symbol_count(text: Column | str = "text") -> Column:
    """Count the symbols that are typical of markup and spam."""
    return regexp_count(text_or_empty(text), lit(SYMBOL_PATTERN)).cast("long")


def duplicate_line_count(text: Column | str = "text") -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    lines = F.filter(
        split(text_or_empty(text), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return (size(lines) - size(array_distinct(lines))).cast("long")


def _evaluate_repetition_rules(docs: DataFrame, limits: RepetitionLimits) -> DataFrame:
    stats = map_text_batches(
        lambda texts: _compute_repetition_stats(texts, limits.min_repeat),
        ", ".join(
            f"{name} {data_type}" for name, data_type in REPETITION_FIELDS.items()
        ),
    )
    within_limits = (
        (col("n_words") >= limits.min_words)
        & (100 * col("n_repeat_words") <= limits.max_covered_percent * col("n_words"))
        & (col("longest_repeat") <= limits.max_repeat)
    )
    return (
        wrap_rows(docs, found=stats)
        .select("row", "found.*")
        .withColumn("kept", within_limits)
    )


def _compute_repetition_stats(texts: pa.Array, min_repeat: int) -> pa.Array:
    words = split_words(texts)
    starts, ends = find_maximal_repeats(words, min_repeat)
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    max_repeat_lengths, repeat_word_counts = np.zeros((2, len(texts)), np.int64)
    np.maximum.at(max_repeat_lengths, text_indices, ends - starts)
    starts, ends, text_indices = merge_spans(starts, ends, text_indices)
    np.add.at(repeat_word_counts, text_indices, ends - starts)
    spans = to_struct_array(
        start=starts - words.bounds[text_indices], end=ends - words.bounds[text_indices]
    )
    return to_struct_array(
        n_words=words.counts,
        n_repeat_words=repeat_word_counts,
        longest_repeat=max_repeat_lengths,
        repeat_spans=to_list_array(
            np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
        ),
    )
