import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import queries
from tallymart.llm.quality_rules import (
    RepetitionLimits,
    duplicate_line_count,
    with_repetition,
)
from tallymart.llm.suffix_array import find_maximal_repeats, build_suffix_array
from tallymart.llm.words import split_words
from tests.helpers import physical_plan, rows
from tests.llm.corpora import (
    make_documents_df,
    generate_text,
    read_sample_rows,
    words_of,
)


def repeated_ngram_positions(words: list[str], ngram_size: int) -> set[int]:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    starts = (start for start, ngram in enumerate(ngrams) if counts[ngram] > 1)
    return {start + offset for start in starts for offset in range(ngram_size)}


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 2), max_size=70))
def test_suffix_and_lcp_arrays_match_brute_force(sequence):
    tokens = [*sequence, 0]
    suffix_array, lcp = build_suffix_array(np.array(tokens))
    assert suffix_array.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    pairs = zip(suffix_array, suffix_array[1:])
    assert lcp.tolist() == [
        len(commonprefix([tokens[a:], tokens[b:]])) for a, b in pairs
    ]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.text("ab", max_size=40), min_size=1, max_size=4), st.integers(1, 5))
def test_maximal_repeats_cover_ngrams_repeated_within_each_text(texts, ngram_size):
    words = split_words(pa.array([" ".join(text) for text in texts]))
    covered = {
        pos
        for span in zip(*find_maximal_repeats(words, ngram_size))
        for pos in range(*span)
    }
    positions_by_text = (
        repeated_ngram_positions(list(text), ngram_size) for text in texts
    )
    assert covered == {
        offset + pos
        for offset, positions in zip(words.bounds, positions_by_text)
        for pos in positions
    }


def test_repetition_filter_limits_repeated_fraction_and_longest_repeat(spark):
    def make_text(repeat_len: int, gap_len: int) -> str:
        return f"{generate_text(1, repeat_len)} {generate_text(2, gap_len)} {generate_text(1, repeat_len)}"

    texts = [
        make_text(9, 42),
        make_text(9, 41),
        make_text(12, 200),
        make_text(13, 200),
        make_text(7, 6),
        generate_text(3, 19),
    ]
    result_df = with_repetition(
        make_documents_df(spark, [*texts, "x " * 50]), RepetitionLimits(max_repeat=12)
    )
    assert rows(result_df, "doc_id", "longest_repeat", "repeat_spans", "kept") == [
        (0, 9, [(0, 9), (51, 60)], True),
        (1, 9, [(0, 9), (50, 59)], False),
        (2, 12, [(0, 12), (212, 224)], True),
        (3, 13, [(0, 13), (213, 226)], False),
        (4, 0, [], True),
        (5, 0, [], False),
        (6, 49, [(0, 50)], False),
    ]
    assert "Exchange" not in physical_plan(result_df)


def test_duplicate_line_count_only_counts_identical_non_blank_lines(spark):
    docs_df = make_documents_df(spark, ["a\n\n \na\n \n\na \na\r\na", None])
    assert rows(docs_df.select("doc_id", duplicate_line_count())) == [(0, 2), (1, 0)]


def test_query_matches_python_reference_on_sample_data(spark, sample_dir):
    expected = []
    for doc in read_sample_rows(sample_dir):
        text = doc["text"] or ""
        words = words_of(text)
        lines = list(filter(words_of, text.split("\n")))
        repeated_word_count = len(repeated_ngram_positions(words, 8))
        symbol_count = len(re.findall("[#*$%&|<>]", text))
        counts = len("".join(words)), symbol_count, len(lines) - len(set(lines))
        failed = len(words) < 20 or 100 * repeated_word_count > 30 * len(words)
        expected.append(
            (doc["doc_id"], len(words), *counts, repeated_word_count, failed)
        )
    actual = queries.repetition_rules(spark, sample_dir).collect()
    assert sorted(row[:7] for row in actual) == sorted(expected)
    assert all(
        row.kept == (not row.base_failed and row.longest_repeat <= 200)
        for row in actual
    )
