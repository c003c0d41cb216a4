"""Document toxicity scoring using ordinal regression on bag-of-words features.

The model is trained on a bounded sample of graded documents. It is small enough to be serialized in
the task closure, so scoring a corpus requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    make_valid_utf8,
    monotonically_increasing_id,
    octet_length,
    sign,
    sqrt,
    stddev_pop,
    xxhash64,
)

from tallymart.llm.frames import unwrap_rows, wrap_rows
from tallymart.llm.ordinal import SparseMatrix, exceedance_probabilities, fit_ordinal
from tallymart.llm.words import (
    to_list_array,
    map_text_batches,
    iter_batch_slices,
    split_words,
    to_struct_array,
    text_or_empty,
)
from tallymart.scratch import materialize, temporary_folder

# Terms are runs of letters and digits; all non-ASCII characters are treated as letters.
IN_TERM = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

# Each term also counts toward its stem, a fixed-length prefix shared with its inflected forms.
STEM_LENGTH = 5
STEM_MARK = b"-"

# Any term can receive a weight, but terms that may correlate with toxicity by chance are penalized
# more. A term's scale is 0.5 when its toxic rate is this many standard errors above the base rate.
HALF_SCALE_SCORE = 4
MIN_SCALE = 1 / 8

# A term is considered offensive if a single occurrence at least doubles the odds of toxicity.
OFFENDING_WEIGHT = np.log(2)


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for ``terms`` followed by ``stems``, shared across all grade ``thresholds``."""

    terms: tuple[bytes, ...]
    stems: tuple[bytes, ...]
    weights: np.ndarray
    thresholds: np.ndarray


def train_toxicity(
    docs_df: DataFrame,
    grades_df: DataFrame,
    escalate_at: Sequence[int] = (),
    max_examples: int = 40_000,
    max_bytes: int = 128 << 20,
    penalty: float = 0.05,
) -> ToxicityModel:
    """Train on documents with a ``grade`` (0 is harmless) in ``grades_df``, joined on ``doc_id``.

    Documents are sampled by hash, up to ``max_examples`` distinct texts and ``max_bytes`` in total.
    All terms in the sample are candidate features. Null and negative grades are ignored, and a text
    with multiple grades takes the highest. If no grade is above 0, the model flags nothing as toxic.

    ``escalate_at`` derives severity grades from binary labels. An initial fit identifies offensive
    terms, then each toxic example's grade is incremented once for every threshold in
    ``escalate_at`` that its count of offensive term occurrences reaches.
    """
    with temporary_folder(docs_df.sparkSession) as temp_dir:
        sample_df = _sample(docs_df, grades_df, max_examples, max_bytes, temp_dir)
        terms, scales = _compute_term_scales(sample_df)
        count_blocks, labels = _collect_term_counts(sample_df, terms)
    features = [_apply_sublinear_tf(block) for block in count_blocks]
    weights, thresholds = fit_ordinal(features, labels, penalty, scales=scales)
    is_stem = pc.ends_with(terms, STEM_MARK).to_numpy(zero_copy_only=False)
    if escalate_at:
        stem_indices = pc.index_in(_stem_terms(terms), terms).fill_null(-1).to_numpy()
        is_offensive = ~is_stem & (
            weights + np.append(weights, 0)[stem_indices] >= OFFENDING_WEIGHT
        )
        offensive_counts = sum(block.times(is_offensive) for block in count_blocks)
        labels = labels + (labels > 0) * np.searchsorted(
            sorted(escalate_at), offensive_counts, "right"
        )
        weights, thresholds = fit_ordinal(features, labels, penalty, scales=scales)
    nonzero_indices = [np.flatnonzero(weights * mask) for mask in (~is_stem, is_stem)]
    terms_and_stems = (
        tuple(terms.take(indices).to_pylist()) for indices in nonzero_indices
    )
    return ToxicityModel(
        *terms_and_stems, weights[np.concatenate(nonzero_indices)], thresholds
    )


def with_toxicity(
    docs_df: DataFrame, model: ToxicityModel, max_severity: float = 0.5
) -> DataFrame:
    """Add a ``severity`` column (the expected grade of the full text) and a ``toxic`` flag.

    A document is toxic if its severity exceeds ``max_severity``. Null or empty texts, and texts with
    no known term or stem, get the minimum severity. Rows are scored independently of each other and
    of their IDs, so duplicates get the same score. Existing ``severity`` and ``toxic`` columns are
    replaced; all others are preserved. Empty input returns an empty DataFrame.
    """
    terms = pa.array(model.terms + model.stems, pa.large_binary())

    def predict_severity(texts: pa.Array) -> pa.Array:
        scores = _apply_sublinear_tf(_count_terms(texts, terms)).times(model.weights)
        return pa.array(exceedance_probabilities(scores, model.thresholds).sum(axis=1))

    scored_df = wrap_rows(
        docs_df, severity=map_text_batches(predict_severity, "double")
    )
    flagged_df = scored_df.withColumn("toxic", col("severity") > max_severity)
    return unwrap_rows(flagged_df, "severity", "toxic")


def _sample(
    docs_df: DataFrame,
    grades_df: DataFrame,
    max_examples: int,
    max_bytes: int,
    temp_dir: str,
) -> DataFrame:
    """Sample distinct graded texts. Sorts and broadcasts are capped at ``max_examples`` rows."""
    max_grades_df = (
        grades_df.filter("grade >= 0")
        .groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
    )
    sampled_grades_df = max_grades_df.orderBy(xxhash64("doc_id")).limit(max_examples)
    texts_df = docs_df.select("doc_id", make_valid_utf8(text_or_empty()).alias("text"))
    texts_df = texts_df.join(broadcast(sampled_grades_df), "doc_id").select(
        "text", "grade", monotonically_increasing_id().alias("number")
    )
    texts_df = materialize(texts_df, temp_dir)
    deduped_df = texts_df.groupBy(xxhash64("text").alias("hash")).agg(
        F.min("number").alias("number"),
        F.max("grade").cast("long").alias("grade"),
        F.max(octet_length("text")).alias("bytes"),
    )
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("hash"))
    selected_df = (
        deduped_df.filter(col("bytes") <= max_bytes).orderBy("hash").limit(max_examples)
    )
    selected_df = materialize(
        selected_df.withColumn("fits", cumulative_bytes <= max_bytes).filter("fits"),
        temp_dir,
    )
    return (
        texts_df.drop("grade")
        .join(broadcast(selected_df), "number")
        .select("hash", "text", "grade")
    )


def _compute_term_scales(sample_df: DataFrame) -> tuple[pa.Array, np.ndarray]:
    """Return the terms and stems in toxic texts and their scales. Others would get zero weight."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_batch_slices(batch["text"]):
                doc_indices, term_ids, vocabulary = _extract_terms(
                    batch["text"][batch_slice]
                )
                term_counts = _build_count_matrix(
                    doc_indices,
                    term_ids,
                    batch_slice.stop - batch_slice.start,
                    len(vocabulary),
                )
                is_toxic = batch["grade"][batch_slice].to_numpy()[term_counts.rows] > 0
                doc_counts = np.bincount(term_counts.columns), np.bincount(
                    term_counts.columns, is_toxic
                ).astype(int)
                terms = vocabulary.cast(pa.binary())
                yield pa.record_batch(
                    [terms, *doc_counts], ["term", "documents", "toxic"]
                )

    base_rate, stddev = sample_df.agg(
        avg(sign("grade")), stddev_pop(sign("grade"))
    ).first()
    if not stddev:
        return pa.array([], pa.large_binary()), np.empty(0)
    z_score = (
        (F.sum("toxic") - base_rate * F.sum("documents"))
        / stddev
        / sqrt(F.sum("documents"))
    )
    term_stats = (
        sample_df.mapInArrow(
            count_doc_frequencies, "term binary, documents long, toxic long"
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), z_score.alias("score"))
        .filter("toxic > 0")
        .toArrow()
        .sort_by("term")
    )
    odds = (np.maximum(term_stats["score"].to_numpy(), 0) / HALF_SCALE_SCORE) ** 4
    scales = np.maximum(odds / (1 + odds), MIN_SCALE)
    return term_stats["term"].combine_chunks().cast(pa.large_binary()), scales


def _collect_term_counts(
    sample_df: DataFrame, terms: pa.Array
) -> tuple[list[SparseMatrix], np.ndarray]:
    """Collect the sample's document-term counts (in row blocks) and grades to the driver."""

    def encode_term_counts(texts: pa.Array) -> pa.Array:
        term_counts = _count_terms(texts, terms)
        offsets = np.searchsorted(term_counts.rows, np.arange(len(texts) + 1))
        entries = to_struct_array(
            term=term_counts.columns.astype(np.int32),
            uses=term_counts.values.astype(np.int32),
        )
        return to_list_array(offsets, entries)

    term_counts_col = map_text_batches(
        encode_term_counts, "array<struct<term: int, uses: int>>"
    )
    table = sample_df.select("hash", "grade", term_counts_col.alias("uses")).toArrow()
    hash_order = np.argsort(table["hash"].to_numpy())
    ranks = np.argsort(hash_order).astype(np.int32)
    shape = (len(table), len(terms))
    blocks = [SparseMatrix(*np.empty((3, 0), np.int32), shape)]
    for chunk in table["uses"].chunks:
        rows = np.repeat(ranks[: len(chunk)], chunk.value_lengths().to_numpy())
        columns, values = (field.to_numpy() for field in chunk.flatten().flatten())
        blocks.append(SparseMatrix(rows, columns, values, shape))
        ranks = ranks[len(chunk) :]
    return blocks, table["grade"].to_numpy()[hash_order]


def _stem_terms(terms: pa.Array) -> pa.Array:
    """Return each term's stem, or null if the term is shorter than ``STEM_LENGTH``."""
    terms = terms.cast(pa.large_string())
    stems = pc.utf8_replace_slice(terms, STEM_LENGTH, 1 << 31, STEM_MARK)
    return pc.if_else(pc.less(pc.utf8_length(terms), STEM_LENGTH), None, stems).cast(
        "large_binary"
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the document index and term ID of each term or stem occurrence, and the vocabulary."""
    words = split_words(pc.utf8_lower(texts), IN_TERM)
    stems = _stem_terms(words.vocabulary).dictionary_encode()
    doc_indices = words.owners
    stem_ids = stems.indices.fill_null(-1).to_numpy()[words.ids]
    term_ids = np.append(words.ids, len(words.vocabulary) + stem_ids[stem_ids >= 0])
    vocabulary = pa.concat_arrays([words.vocabulary, stems.dictionary])
    return np.append(doc_indices, doc_indices[stem_ids >= 0]), term_ids, vocabulary


def _count_terms(texts: pa.Array, terms: pa.Array) -> SparseMatrix:
    doc_indices, term_ids, vocabulary = _extract_terms(texts)
    columns = pc.index_in(vocabulary, terms).fill_null(-1).to_numpy()[term_ids]
    return _build_count_matrix(
        doc_indices[columns >= 0], columns[columns >= 0], len(texts), len(terms)
    )


def _build_count_matrix(
    rows: np.ndarray, columns: np.ndarray, num_rows: int, num_columns: int
) -> SparseMatrix:
    flat_indices, counts = np.unique(rows * num_columns + columns, return_counts=True)
    return SparseMatrix(
        *np.divmod(flat_indices, max(num_columns, 1)), counts, (num_rows, num_columns)
    )


def _apply_sublinear_tf(uses: SparseMatrix) -> SparseMatrix:
    """Apply sublinear term frequency scaling, ``log2(1 + count)``, so one occurrence maps to 1."""
    return replace(uses, values=np.log2(1 + uses.values, dtype=np.float32))
