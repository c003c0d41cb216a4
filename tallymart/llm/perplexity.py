"""Quality filtering by perplexity under a Kneser-Ney model of trusted text, with per-language cutoffs.

The model's vocabulary and counts stay in tables, sharded by the word before the predicted word.
Shards of frequent words are split into partitions (``part``). To score a corpus, its n-grams are
shuffled to those partitions and joined with the counts, producing one partial sum per document and
partition. Skewed partitions are spread across several salt buckets (``lane``).
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, groupby, islice
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    isnotnull,
    lit,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from tallymart.llm.frames import uniform, unwrap_rows, wrap_rows
from tallymart.llm.kneser_ney import (
    BOUNDARY_ID,
    MAX_ORDER,
    Ngrams,
    SmoothedNgrams,
    iter_count_tables,
    counts_of_counts,
    estimate_discounts,
    merge_ngram_tables,
    find_key_indices,
    unigram_probabilities,
)
from tallymart.llm.ngram_blocks import (
    FIRST_WORD,
    TABLE_COLUMNS,
    ShardLayout,
    groups,
    build_ngram_blocks,
    compress_int64,
    serialize_table,
    unpacked,
    deserialize_table,
    word_classes,
)
from tallymart.llm.words import small_batches, word_count
from tallymart.operators.relational import lookup_join
from tallymart.scratch import materialize, short_lived_shuffles, temporary_folder
from tallymart.sources.tables import create_local_df

NGRAMS_PER_TASK = 10_000_000
MIN_SHARDS = 16
MERGE_FAN_IN = 8

# A task decompresses its counts all at once, so it holds fewer counts than n-grams to score, by
# this factor.
UNPACKED_SIZE = 5

# A large corpus is scored against a subset of the shards per pass to reduce scratch disk usage.
MAX_PASSES = 4

# Fraction of documents sampled to plan shards, partitions and salting. Does not affect results.
PLANNING_SHARE = 0.02

# Surprisal is summed as fixed-point integers so that totals do not depend on summation order.
UNITS_PER_NAT = 100_000

# Quantiles are exact on a log-perplexity scale quantized to this many steps per nat.
STEPS_PER_NAT = 1000

LANE = ("shard", "part", "lane")
SUMS = ("tokens", "words", "units")


@dataclass(frozen=True)
class GlobalStats:
    """Statistics shared by all shards. Their size is independent of the training corpus.

    ``seen`` holds the counts of counts for each order from 1, ``pairs`` is the number of distinct
    bigrams, and ``classes`` holds the number of distinct words in each word class.
    """

    seen: np.ndarray
    pairs: int
    classes: np.ndarray

    def unigrams(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the given continuation counts."""
        return unigram_probabilities(
            counts, self.seen[0], self.pairs, FIRST_WORD + self.classes.sum()
        )

    def spelling(self) -> np.ndarray:
        """Return the extra surprisal of an unseen word in each class. Rare classes cost more."""
        return np.append(
            0.0, -np.log((self.classes[1:] + 1) / (self.classes[1:] + 1).sum())
        )


@dataclass(frozen=True)
class LanguageModel:
    """A sharded Kneser-Ney language model.

    ``counts`` has one n-gram table per ``shard`` and ``part``. ``pairs`` has one row per shard,
    with the ``unigrams`` count of each word in the shard's bigrams. The row stores the bigram table
    only if the shard is split, as it can otherwise be derived from ``counts``. An out-of-vocabulary
    (OOV) word is scored as the token for its word class plus a spelling penalty.
    """

    layout: ShardLayout
    counts: DataFrame
    pairs: DataFrame
    totals: GlobalStats


def train_language_model(
    trusted_docs: DataFrame, order: int = 3, ngrams_per_task: int = NGRAMS_PER_TASK
) -> LanguageModel:
    """Train a model by counting every word and n-gram in the trusted documents, without pruning.

    Null text counts as empty, duplicate rows count again, and empty input gives a uniform model.
    """
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be 2 to {MAX_ORDER}")
    spark = trusted_docs.sparkSession
    texts = _with_document_hash(trusted_docs)
    with temporary_folder(spark) as temp_dir, small_batches(
        spark
    ), short_lived_shuffles(spark):
        sample = materialize(_sample_for_planning(texts), temp_dir)
        layout = _plan_shard_layout(sample, order, ngrams_per_task / UNPACKED_SIZE)
        salt_plan = _plan_salt_buckets(sample, layout, ngrams_per_task)
        max_buckets = salt_plan.agg(F.max("lanes")).first()[0]
        counts = materialize(
            _tree_merge_tables(
                _build_salted_blocks(texts, layout, salt_plan),
                max_buckets,
                "shard",
                "part",
            )
        )
        bigrams = counts.mapInArrow(
            _extract_bigram_tables, f"shard long, lane long, {TABLE_COLUMNS}"
        )
        bigrams = materialize(
            _tree_merge_tables(bigrams, max(layout.parts), "shard"), temp_dir
        )
        bigrams = materialize(_with_unigrams(bigrams, layout), temp_dir)
        stats = _totals(counts, bigrams, layout)
        return LanguageModel(
            layout,
            counts,
            materialize(_clear_redundant_bigrams(bigrams, layout)),
            stats,
        )


def with_perplexity(
    docs: DataFrame,
    model: LanguageModel,
    quantile: float = 0.9,
    ngrams_per_task: int = NGRAMS_PER_TASK,
) -> DataFrame:
    """Add each document's full-text ``perplexity``, its ``lang``'s ``threshold``, and ``kept``.

    The threshold is the ``quantile`` of perplexity over all documents in the language, rounded up
    by at most 0.1%. Documents at or below it are kept. Null languages form their own group. A null
    text or one without words has null perplexity, is excluded from the threshold and is not kept.
    Duplicate rows each count and get the same result, and ids may be null. Other columns are
    preserved, except any with the same name as an output column. Empty input produces empty output.
    """
    if not 0 < quantile <= 1:
        raise ValueError("quantile must be above 0 and at most 1")
    with small_batches(docs.sparkSession), short_lived_shuffles(docs.sparkSession):
        scores = materialize(
            _compute_surprisal(_with_document_hash(docs), model, ngrams_per_task)
        )
    wrapped = wrap_rows(docs, document=xxhash64("doc_id", "text"), lang=col("lang"))
    scored = wrapped.join(scores, "document", "left")
    scored = scored.withColumn("step", F.ceil(col("nats") * STEPS_PER_NAT))
    thresholds = materialize(_compute_thresholds(scored, quantile))
    flagged = lookup_join(
        scored, thresholds, ["lang"], ["document"], "left"
    ).withColumns(
        {
            "perplexity": exp("nats"),
            "threshold": exp(col("last_step") / STEPS_PER_NAT),
            "kept": coalesce(col("step") <= col("last_step"), lit(False)),
        }
    )
    return unwrap_rows(flagged, "perplexity", "threshold", "kept")


def _with_document_hash(docs: DataFrame) -> DataFrame:
    return docs.select(xxhash64("doc_id", "text").alias("document"), "text")


def _sample_for_planning(texts: DataFrame) -> DataFrame:
    return texts.filter(uniform("document") < PLANNING_SHARE)


def _plan_shard_layout(
    sample: DataFrame, order: int, ngrams_per_part: float
) -> ShardLayout:
    """Plan shards of about ``ngrams_per_part``, splitting those skewed by frequent words."""
    sampled_per_part = ngrams_per_part * PLANNING_SHARE
    n_sampled = sample.agg(zeroifnull(F.sum(word_count() + 1))).first()[0]
    n_shards = max(MIN_SHARDS, ceil(n_sampled / sampled_per_part))
    blocks = build_ngram_blocks(sample, ShardLayout(order, (1,) * n_shards))
    sizes = dict(blocks.groupBy("shard").sum("ngrams").collect())
    part_counts = (
        max(1, round(sizes.get(shard, 0) / sampled_per_part))
        for shard in range(n_shards)
    )
    return ShardLayout(order, tuple(part_counts))


def _plan_salt_buckets(
    sample: DataFrame, layout: ShardLayout, ngrams_per_task: int
) -> DataFrame:
    """Estimate n-grams (``expected``) and salt buckets (``lanes``) per ``shard`` and ``part``."""
    sample_counts = (
        build_ngram_blocks(sample, layout)
        .groupBy("shard", "part")
        .sum("ngrams")
        .collect()
    )
    sizes = {
        (shard, part): 0
        for shard, n_parts in enumerate(layout.parts)
        for part in range(n_parts)
    }
    sizes |= {
        (shard, part): int(n_ngrams / PLANNING_SHARE)
        for shard, part, n_ngrams in sample_counts
    }
    plan_rows = [
        (*key, size, 1 + size // ngrams_per_task) for key, size in sizes.items()
    ]
    schema = "shard long, part long, expected long, lanes long"
    return create_local_df(sample.sparkSession, plan_rows, schema)


def _build_salted_blocks(
    texts: DataFrame,
    layout: ShardLayout,
    salt_plan: DataFrame,
    shards: slice = slice(None),
) -> DataFrame:
    """Build blocks salted by Spark partition id, so a retried task assigns the same ``lane``."""
    blocks = build_ngram_blocks(texts, layout, shards).join(
        broadcast(salt_plan), ["shard", "part"]
    )
    return blocks.withColumn("lane", spark_partition_id() % col("lanes")).drop("lanes")


def _rows(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[dict]:
    """Yield rows as dicts, converting one at a time because each row is large."""
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()


def _tree_merge_tables(blocks: DataFrame, n_buckets: int, *keys: str) -> DataFrame:
    """Tree-reduce up to ``n_buckets`` salt buckets into one table per value of ``keys``."""

    def merge_group(group: pa.Table) -> pa.Table:
        table = merge_ngram_tables([deserialize_table(row) for row in _rows([group])])
        return pa.Table.from_pylist(
            [next(_rows([group])) | serialize_table(table)], group.schema
        )

    blocks = blocks.select(*keys, "lane", "words", "ids", "counts")
    while True:
        blocks = blocks.groupBy(*keys, "lane").applyInArrow(merge_group, blocks.schema)
        if n_buckets == 1:
            return blocks.drop("lane")
        blocks = blocks.withColumn("lane", expr(f"lane DIV {MERGE_FAN_IN}"))
        n_buckets = -(-n_buckets // MERGE_FAN_IN)


def _extract_bigram_tables(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        *_, bigrams = iter_count_tables(deserialize_table(row))
        merge_key = {"shard": row["shard"], "lane": row["part"]}
        yield pa.RecordBatch.from_pylist([merge_key | serialize_table(bigrams)])


def _get_higher_order_tables(part: dict) -> list[Ngrams]:
    """Return a partition's tables of order 3 and up. Their contexts occur in no other partition."""
    return list(
        islice(iter_count_tables(deserialize_table(part)), len(part["ids"]) - 2)
    )[::-1]


def _with_unigrams(bigrams: DataFrame, layout: ShardLayout) -> DataFrame:
    """Add ``unigrams``: for each word in a row, the number of bigrams ending in it in all shards.

    Partial counts are shuffled to the word's own shard (``home``), summed and joined back.
    """

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            table, output_rows = deserialize_table(row), []
            continuation_counts = np.bincount(table.ids[-1], minlength=len(table.words))
            for home_shard, ids in groups(layout.shards_of(table.words)):
                partial_table = Ngrams(
                    table.words[ids],
                    np.arange(len(ids))[None],
                    continuation_counts[ids],
                )
                output_rows.append(
                    {"shard": row["shard"], "home": home_shard}
                    | serialize_table(partial_table)
                )
            yield pa.RecordBatch.from_pylist(output_rows)

    def sum_partial_counts(group: pa.Table) -> pa.Table:
        tables = [deserialize_table(row) for row in _rows([group])]
        merged = merge_ngram_tables(tables)
        totals = [
            compress_int64(merged.counts[find_key_indices(merged.words, table.words)])
            for table in tables
        ]
        return group.select(["shard", "home"]).append_column("sums", [totals])

    def attach_unigrams(shard_table: pa.Table, shard_totals: pa.Table) -> pa.Table:
        word_keys = deserialize_table(next(_rows([shard_table]))).words
        totals_by_home = {row["home"]: row["sums"] for row in shard_totals.to_pylist()}
        unigrams = np.zeros(len(word_keys), np.int64)
        for home_shard, ids in groups(layout.shards_of(word_keys)):
            unigrams[ids] = unpacked(totals_by_home[home_shard])
        return shard_table.append_column("unigrams", [[compress_int64(unigrams)]])

    partial_counts = bigrams.mapInArrow(
        emit_partial_counts, f"shard long, home long, {TABLE_COLUMNS}"
    )
    total_counts = partial_counts.groupBy("home").applyInArrow(
        sum_partial_counts, "shard long, home long, sums binary"
    )
    cogrouped = bigrams.groupBy("shard").cogroup(total_counts.groupBy("shard"))
    return cogrouped.applyInArrow(
        attach_unigrams, f"shard long, {TABLE_COLUMNS}, unigrams binary"
    )


def _clear_redundant_bigrams(bigrams: DataFrame, layout: ShardLayout) -> DataFrame:
    """Null out the bigram tables of single-partition shards, whose counts already contain them."""
    is_split = col("shard").isin(
        [shard for shard, n_parts in enumerate(layout.parts) if n_parts > 1]
    )
    table_columns = {
        name: when(is_split, col(name)) for name in ("words", "ids", "counts")
    }
    return bigrams.withColumns(table_columns)


def _totals(counts: DataFrame, bigrams: DataFrame, layout: ShardLayout) -> GlobalStats:
    """Aggregate the global statistics across all shards and partitions."""
    n_stats = 1 + FIRST_WORD + 5 * layout.order

    def split_fields(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_bigrams, class_sizes, count_freqs = np.split(values, [1, 1 + FIRST_WORD])
        return count_freqs.reshape(layout.order, -1), n_bigrams, class_sizes

    def compute_partial_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            count_freqs, n_bigrams, class_sizes = split_fields(
                values := np.zeros(n_stats, np.int64)
            )
            if "unigrams" in row:
                table = deserialize_table(row)
                is_local = layout.shards_of(table.words) == row["shard"]
                count_freqs[0] = counts_of_counts(unpacked(row["unigrams"])[is_local])
                count_freqs[1], n_bigrams[0] = counts_of_counts(table.counts), len(
                    table.counts
                )
                class_sizes[1:] = np.bincount(
                    word_classes(table.words[is_local]), minlength=FIRST_WORD
                )[1:]
            else:
                for index, table in enumerate(_get_higher_order_tables(row), 2):
                    count_freqs[index] = counts_of_counts(table.counts)
            yield pa.record_batch({"index": np.arange(n_stats), "value": values})

    count_freqs, n_bigrams, class_sizes = split_fields(
        sums := np.zeros(n_stats, np.int64)
    )
    partial_stats = (
        df.mapInArrow(compute_partial_stats, "index long, value long")
        for df in (counts, bigrams)
    )
    for index, value in (
        reduce(DataFrame.union, partial_stats).groupBy("index").sum("value").collect()
    ):
        sums[index] = value
    return GlobalStats(count_freqs, int(n_bigrams[0]), class_sizes)


def _compute_surprisal(
    texts: DataFrame, model: LanguageModel, ngrams_per_task: int
) -> DataFrame:
    """Compute the mean surprisal per token (``nats``) of each ``document`` that has words."""
    salt_plan = _plan_salt_buckets(
        _sample_for_planning(texts), model.layout, ngrams_per_task
    )
    n_passes = min(
        MAX_PASSES, 1 + salt_plan.agg(F.sum("expected")).first()[0] // ngrams_per_task
    )
    partial_sums = [
        materialize(_score_pass(texts, model, salt_plan, pass_index, n_passes))
        for pass_index in range(n_passes)
    ]
    mean_nats = F.sum("units") / F.sum("tokens") / UNITS_PER_NAT
    by_document = reduce(DataFrame.union, partial_sums).groupBy("document")
    return by_document.agg(when(F.sum("words") > 0, mean_nats).alias("nats"))


def _score_pass(
    texts: DataFrame,
    model: LanguageModel,
    salt_plan: DataFrame,
    pass_index: int,
    n_passes: int,
) -> DataFrame:
    """Sum ``tokens``, ``words`` and ``units`` per ``document`` over the shards of one pass.

    A token's probability is its unigram probability times the lift from its context. Each n-gram is
    scored with its own lift, but with the unigram probability of the word before the predicted one,
    which is available in its shard. The total is unchanged because every text begins and ends with
    the boundary token.
    """
    stats = model.totals

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), itemgetter(*LANE)):
            yield from _score_salt_bucket(rows, stats)

    salt_buckets = salt_plan.select(
        "shard", "part", expr("explode(sequence(0L, lanes - 1)) AS lane")
    )
    salt_buckets = broadcast(salt_buckets.filter(col("shard") % n_passes == pass_index))
    model_rows = model.pairs.join(salt_buckets, "shard").unionByName(
        model.counts.join(salt_buckets, ["shard", "part"]), allowMissingColumns=True
    )
    return (
        _build_salted_blocks(
            texts, model.layout, salt_plan, slice(pass_index, None, n_passes)
        )
        .unionByName(model_rows, allowMissingColumns=True)
        .repartition(*LANE)
        .sortWithinPartitions(*LANE, isnotnull("owners"))
        .mapInArrow(
            score_partition, ", ".join(f"{name} long" for name in ("document", *SUMS))
        )
        .groupBy("document")
        .agg(*(F.sum(name).alias(name) for name in SUMS))
    )


def _score_salt_bucket(
    rows: Iterator[dict], stats: GlobalStats
) -> Iterator[pa.RecordBatch]:
    """Stream a salt bucket's blocks and yield per-document sums. Model rows must come first."""
    model_rows = []
    for row in rows:
        if row["owners"] is not None:
            break
        model_rows.append(row)
    else:
        return
    # Workers are reused across tasks and would otherwise retain memory from their largest batches.
    pa.default_memory_pool().release_unused()
    smoothed, vocabulary, counts = _load_model_part(model_rows, stats)
    model_rows.clear()
    unigram_probs = stats.unigrams(np.append(counts, 0))
    oov_penalties = stats.spelling()
    for block in chain([row], rows):
        ngrams, doc_indices = deserialize_table(block), unpacked(block["owners"])
        vocab_indices = find_key_indices(vocabulary, ngrams.words)
        word_probs = unigram_probs[vocab_indices]
        word_nats = oov_penalties[word_classes(ngrams.words)] * (
            vocab_indices == len(vocabulary)
        ) - np.log(word_probs)
        nats = word_nats[ngrams.ids[0]] - np.log(smoothed.lifts(ngrams, word_probs))
        metrics = (ngrams.words != BOUNDARY_ID)[ngrams.ids[0]], np.rint(
            nats * UNITS_PER_NAT
        )
        doc_sums = (
            np.bincount(doc_indices, np.repeat(metric, ngrams.counts))
            for metric in metrics
        )
        columns = unpacked(block["documents"]), np.bincount(doc_indices), *doc_sums
        yield pa.record_batch(
            [column.astype(np.int64) for column in columns], ["document", *SUMS]
        )


def _load_model_part(
    model_rows: list[dict], stats: GlobalStats
) -> tuple[SmoothedNgrams, np.ndarray, np.ndarray]:
    """Load the smoothed n-grams, vocabulary and unigram counts from partition and shard rows."""
    tables = []
    vocabulary = np.empty(0, np.uint64)
    counts = np.empty(0, np.int64)
    for part_row in (row for row in model_rows if row["unigrams"] is None):
        tables = list(iter_count_tables(deserialize_table(part_row)))[::-1]
    for shard_row in (row for row in model_rows if row["unigrams"] is not None):
        tables[:1] = [
            deserialize_table(shard_row) if shard_row["words"] else tables[0].trimmed()
        ]
        vocabulary = tables[0].words
        counts = unpacked(shard_row["unigrams"])
    discounts = np.array(
        [estimate_discounts(count_freqs) for count_freqs in stats.seen[1:]]
    )
    return SmoothedNgrams(tables, discounts), vocabulary, counts


def _compute_thresholds(scored: DataFrame, quantile: float) -> DataFrame:
    """Compute the inclusive cutoff (``last_step``) per ``lang``, shuffling only counts per step."""
    last_step = f"percentile_disc({quantile}) WITHIN GROUP (ORDER BY step) AS last_step"
    return scored.groupBy("lang").agg(expr(last_step))
