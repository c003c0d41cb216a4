"""PII detection and masking using validated regexes and a word-shape tagger.

The regexes match common formats of emails, IP addresses, card numbers and phone numbers. The
tagger, a conditional random field (CRF) trained on labelled data, adds other formats and entity
types such as names, addresses and credentials. Detection and masking require no shuffle.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, octet_length, when

from tallymart.llm.crf import Crf, fit_crf
from tallymart.llm.frames import unwrap_rows, wrap_rows
from tallymart.llm.pii_patterns import Span, is_card, find_pattern_spans
from tallymart.llm.word_shapes import build_line_sequences
from tallymart.llm.words import (
    WordBatch,
    map_text_batches,
    split_words,
    text_or_empty,
    to_utf8_buffers,
)

PATTERN_KINDS = ("email", "ip", "card", "phone")

# BIO encoding: 0 is outside any entity. Kind k uses 2k + 1 for begin and 2k + 2 for inside.
OUTSIDE_LABEL = 0

FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
FINDING_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)

# A tagged card number must have at least this many digits and pass the Luhn check.
MIN_TAGGED_CARD_DIGITS = 13


@dataclass(frozen=True)
class PiiTagger:
    """CRF tagger that labels each word in a line as non-PII or as part of one of ``kinds``."""

    kinds: tuple[str, ...]
    crf: Crf

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Yield the text index and span of each tagged entity."""
        words = split_words(texts)
        labels = self.crf.decode(build_line_sequences(texts, words))
        kind_ids = (labels - 1) // 2
        continues_span = np.zeros(len(labels) + 1, bool)
        continues_span[1:-1] = (labels[1:] % 2 == 0) & (kind_ids[1:] == kind_ids[:-1])
        continues_span[words.bounds] = False
        first_words = np.flatnonzero((labels != OUTSIDE_LABEL) & ~continues_span[:-1])
        last_words = np.flatnonzero((labels != OUTSIDE_LABEL) & ~continues_span[1:])
        text_indices, starts, _ = _locate_words(texts, words, first_words)
        _, _, ends = _locate_words(texts, words, last_words)
        for text_idx, kind_id, start, end in np.stack(
            [text_indices, kind_ids[first_words], starts, ends], 1
        ).tolist():
            yield text_idx, (self.kinds[kind_id], start, end)


def train_tagger(examples: DataFrame, max_bytes: int = 4 << 20) -> PiiTagger:
    """Train a tagger on ``text`` and ``spans`` (``kind``, ``start``, ``end``, in code points).

    A word is labelled by any span it overlaps. Null texts are treated as empty. Null spans and
    spans with a null field are ignored, and a tagger trained without spans detects nothing.
    Training runs on the driver, so more than ``max_bytes`` of text raises ``ValueError``.
    """
    examples = examples.select(text_or_empty().alias("text"), "spans")
    if (examples.agg(F.sum(octet_length("text") + 1)).first()[0] or 0) > max_bytes:
        raise ValueError(f"The labelled table has more than {max_bytes} bytes of text")
    table = examples.toArrow()
    texts = table["text"].combine_chunks()
    spans = [
        (text_idx, span)
        for text_idx, text_spans in enumerate(table["spans"].to_pylist())
        for span in text_spans or ()
        if span and None not in span.values()
    ]
    kinds = sorted({span["kind"] for _, span in spans})
    words = split_words(texts)
    _, starts, ends = _locate_words(texts, words, np.arange(len(words.ids)))
    labels = np.full(len(words.ids), OUTSIDE_LABEL)
    for text_idx, span in spans:
        word_indices = np.arange(*words.bounds[text_idx : text_idx + 2])
        word_indices = word_indices[
            (starts[word_indices] < span["end"]) & (ends[word_indices] > span["start"])
        ]
        labels[word_indices] = 2 * kinds.index(span["kind"]) + 2
        labels[word_indices[:1]] -= 1
    return PiiTagger(
        tuple(kinds),
        fit_crf(build_line_sequences(texts, words), labels, 2 * len(kinds) + 1),
    )


def with_pii_findings(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``findings``: ``kind``, ``start``, ``end`` (code points, exclusive) and ``by_pattern``.

    Findings are sorted by kind (``PATTERN_KINDS`` first), then by start offset. All validated regex
    matches are kept, and tagger spans are added only if they overlap none of them. Texts are not
    truncated; null or empty texts have no findings. Rows are processed independently, so duplicate
    rows get the same result and IDs are ignored. Other columns are preserved, but an existing
    ``findings`` column is replaced. Empty input produces empty output.
    """
    findings_col = map_text_batches(
        lambda texts: pa.array(detect_pii(texts, tagger), pa.list_(FINDING_ARROW_TYPE)),
        FINDINGS_SCHEMA,
    )
    return unwrap_rows(wrap_rows(docs, findings=findings_col), "findings")


def mask_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace the PII in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Detection is the same as in :func:`with_pii_findings`. Overlapping findings are merged into one
    placeholder with the kind of the first. Null texts stay null.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(_mask_text, texts.to_pylist(), detect_pii(texts, tagger)), pa.string()
        )

    return docs.withColumn(
        "text", when(isnotnull("text"), map_text_batches(mask_batch, "string"))
    )


def detect_pii(
    texts: pa.Array, tagger: PiiTagger
) -> list[list[tuple[str, int, int, bool]]]:
    """Return the PII findings for each text in a batch."""
    tagged_spans = defaultdict(list)
    for text_idx, span in tagger.spans(texts):
        tagged_spans[text_idx].append(span)
    candidate_indices = pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist()
    findings = [[] for _ in range(len(texts))]
    for text_idx in {*candidate_indices, *tagged_spans}:
        findings[text_idx] = sorted(
            _combine_findings(texts[text_idx].as_py(), tagged_spans[text_idx]),
            key=_finding_sort_key,
        )
    return findings


def _combine_findings(
    text: str, tagged_spans: list[Span]
) -> Iterator[tuple[str, int, int, bool]]:
    pattern_mask = np.zeros(len(text), bool)
    for kind, start, end in find_pattern_spans(text):
        pattern_mask[start:end] = True
        yield kind, start, end, True
    for kind, start, end in tagged_spans:
        value = text[start:end].lstrip(punctuation.replace("+", "").replace("(", ""))
        start = end - len(value)
        value = value.rstrip(punctuation)
        is_valid = kind != "card" or is_card(value, MIN_TAGGED_CARD_DIGITS)
        if value and is_valid and not pattern_mask[start : start + len(value)].any():
            yield kind, start, start + len(value), False


def _finding_sort_key(finding: tuple) -> tuple:
    return [*PATTERN_KINDS, finding[0]].index(finding[0]), *finding


def _mask_text(text: str, findings: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(findings, key=lambda finding: finding[1]):
        if start >= cursor:
            parts += text[cursor:start], f"<{kind.upper()}>"
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _locate_words(
    texts: pa.Array, words: WordBatch, word_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each selected word's text index and its start and end offsets, in code points."""
    data, offsets = to_utf8_buffers(texts)
    continuation_offsets = np.flatnonzero(data & 0xC0 == 0x80)
    text_indices = np.searchsorted(words.bounds, word_indices, "right") - 1
    starts = words.starts[word_indices]
    ends = (
        starts + np.diff(to_utf8_buffers(words.vocabulary)[1])[words.ids[word_indices]]
    )
    byte_offsets = np.stack([offsets[text_indices], starts, ends])
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    return text_indices, starts - text_starts, ends - text_starts
