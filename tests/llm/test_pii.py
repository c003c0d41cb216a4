"""All names, numbers and credentials in these tests are synthetic."""

import re
from hashlib import sha256
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymart.llm import queries
from tallymart.llm.crf import (
    PADDING_FEATURE,
    WINDOW_OFFSETS,
    SequenceBatch,
    Crf,
    compute_marginals,
)
from tallymart.llm.pii import PATTERN_KINDS, detect_pii, mask_pii, train_tagger
from tallymart.llm.pii_examples import SPANS_SCHEMA, generate_synthetic_examples
from tallymart.llm.pii_patterns import find_pattern_spans
from tallymart.sources.tables import create_local_df
from tests.helpers import rows
from tests.llm.corpora import make_documents_df, read_sample_rows

FRAGMENTS = [
    *"a_@.-+ (17é",
    "a@b.c",
    "255",
    "256",
    "1.2.",
    "0001",
    "4111 1111",
    "11111111",
]


def reference_pii_spans(text: str) -> list[tuple]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)][::-1]
        luhn = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)
        )
        if kind == "ip":
            return max(map(int, value.split("."))) <= 255
        if kind == "card":
            return 16 <= len(digits) <= 19 and luhn % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    matches = (
        (kind, match)
        for kind in patterns
        for match in re.finditer(patterns[kind], text)
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_synthetic_examples(spark))


@settings(deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == reference_pii_spans(text)


def test_patterns_skip_long_non_matching_runs():
    text = f"{'a' * 300_000} {'1' * 300_000} {'0' * 9000}1.2.3.4 +1{' ' * 300_000}a@b.c_d@e.f"
    assert [text[end - 5 : end] for *_, end in find_pattern_spans(text)] == [
        "a@b.c",
        "d@e.f",
        "2.3.4",
    ]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 2, 2, 7, 8, 12])
    batch = SequenceBatch(bounds, rng.integers(2, size=12), [["x"], ["x", "y"]])
    weights = rng.normal(size=(len(WINDOW_OFFSETS), 3, 3))
    transitions = 2 * rng.normal(size=(3, 3))
    crf = Crf({"x": 0, "y": 1, PADDING_FEATURE: 2}, weights, transitions)
    text_order = np.argsort(batch.order)
    scores = crf.scores(batch)[text_order]
    labels = crf.decode(batch)
    marginals = compute_marginals(batch, crf.scores(batch), transitions)[0][text_order]
    for indices in filter(len, map(np.arange, bounds, bounds[1:])):
        paths = np.array(list(product(range(3), repeat=len(indices))))
        path_weights = np.exp(
            scores[indices, paths].sum(1)
            + transitions[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        assert labels[indices].tolist() == paths[path_weights.argmax()].tolist()
        np.testing.assert_allclose(
            marginals[indices], np.average(np.eye(3)[paths], 0, path_weights)
        )


def test_tagger_detects_spans_in_held_out_examples(spark, tagger):
    examples = generate_synthetic_examples(spark, 400, seed=1).collect()
    expected = {
        (row, *span) for row, example in enumerate(examples) for span in example.spans
    }
    texts = [example.text for example in examples]
    actual = set()
    for row, (kind, start, end) in tagger.spans(pa.array(texts)):
        value = texts[row][start:end]
        actual.add(
            (
                row,
                kind,
                start + value.startswith('"'),
                start + len(value.rstrip('",.!')),
            )
        )
    assert len(actual & expected) > 0.95 * len(actual | expected)


def test_tagger_masks_pii_missed_by_patterns_without_false_positives(spark, tagger):
    expected = {
        "Grüße 😀 an Dr. Ilse Vornamt und ilse@example.org": "Grüße 😀 an Dr. <NAME> und <EMAIL>",
        "ring (555) 010-4477,\nor +1 (555) 010-4478 today": "ring <PHONE>,\nor <PHONE> today",
        'use token = "00a1b2c3d4e5f6a7b8c9d0e1f2a3b4c5" there': 'use token = "<SECRET>" there',
        "lives at 12 Invented Street with SSN 000-12-3456.": "lives at <ADDRESS> with SSN <SSN>.",
        "paid 4111111111111111 not 4111111111111112": "paid <CARD> not 4111111111111112",
        "from +192.0.2.100 on": "from <PHONE> on",
        None: None,
    }
    non_pii_texts = [
        "Licensed under Version 2.0.",
        "On 2021-03-04 at 10:15:00 we sold 1200. Then 7%.",
    ]
    expected |= {text: text for text in non_pii_texts}
    masked_df = mask_pii(make_documents_df(spark, expected), tagger)
    assert [text for _, text in rows(masked_df, "doc_id", "text")] == list(
        expected.values()
    )


def test_training_without_valid_spans_falls_back_to_patterns(spark):
    invalid_examples = [
        (None, None),
        ("", []),
        ("a b", [None, {"kind": None, "start": 0, "end": 1}]),
    ]
    for examples in ([], invalid_examples):
        empty_tagger = train_tagger(
            create_local_df(spark, examples, f"text string, spans {SPANS_SCHEMA}")
        )
        assert detect_pii(pa.array(["Dr. Nobody a@b.c"]), empty_tagger) == [
            [("email", 11, 16, True)]
        ]


def test_training_rejects_input_over_max_bytes(spark):
    with pytest.raises(ValueError, match="more than 100 bytes"):
        train_tagger(generate_synthetic_examples(spark, 50), max_bytes=100)


def test_query_keeps_all_pattern_spans_and_ignores_plain_prose(spark, sample_dir):
    rows_by_id = {
        row.doc_id: row
        for row in queries.personal_data_spans(spark, sample_dir).collect()
    }
    for doc in read_sample_rows(sample_dir):
        row, spans = rows_by_id.pop(doc["doc_id"]), reference_pii_spans(doc["text"])
        serialized = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERN_KINDS
        ]
        assert row.base_sha256 == sha256(",".join(serialized).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span in serialized
        ] == serialized
        assert re.search("[0-9]|[A-Z]{20}", doc["text"]) or not row.spans
    assert not rows_by_id
