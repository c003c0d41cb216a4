"""Helpers for document DataFrames that preserve other columns and avoid shuffling text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    expr,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tallymart.scratch import materialize

# Row limit and bytes per row of the Bloom filter in :func:`split_by_bloom_filter`. The limit is
# raised if more rows fit within spark.sql.autoBroadcastJoinThreshold.
SIEVE_WORDS = 1 << 20
SIEVE_ROW_BYTES = 16
SIEVE_BITS_PER_ID = 3


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a ``row`` struct so ``columns`` can be added without name collisions."""
    helper_cols = (column.alias(name) for name, column in columns.items())
    return df.select(struct("*").alias("row"), *helper_cols)


def unwrap_rows(df: DataFrame, *output_cols: str) -> DataFrame:
    """Expand the ``row`` struct and append ``output_cols``, replacing fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *output_cols)


def uniform(*columns: Column | str, seed: int = 0) -> Column:
    """Return a deterministic uniform value in [0, 1) by hashing ``columns`` and ``seed``."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)


def split_by_bloom_filter(
    docs: DataFrame, target_ids: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` by ``doc_id`` into possible matches of ``target_ids`` and definite misses.

    Uses a size-bounded broadcast Bloom filter, so ``docs`` is not shuffled. The false positive rate
    grows with the number of IDs, so possible matches still need an exact check.
    """
    max_broadcast_rows = (
        docs.sparkSession._jconf.autoBroadcastJoinThreshold() // SIEVE_ROW_BYTES
    )
    word_index = expr(
        f"pmod(xxhash64(bigint(doc_id)), {max(SIEVE_WORDS, max_broadcast_rows)})"
    )
    bits = (
        f"int(xxhash64(bigint(doc_id), {seed}) & 63)"
        for seed in range(SIEVE_BITS_PER_ID)
    )
    mask = expr(" | ".join(f"shiftleft(1L, {bit})" for bit in bits))
    bloom = materialize(
        target_ids.groupBy(word_index.alias("word")).agg(bit_or(mask).alias("bits"))
    )
    joined = wrap_rows(docs, word=word_index, mask=mask).join(
        broadcast(bloom), "word", "left"
    )
    might_match = expr("(coalesce(bits, 0L) & mask) = mask")
    return unwrap_rows(joined.filter(might_match)), unwrap_rows(
        joined.filter(~might_match)
    )


def filter_by_ids(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return exactly the documents whose ``doc_id`` is in ``target_ids``, shuffling little text.

    False positives from :func:`split_by_bloom_filter` populate a second Bloom filter. Only
    documents that match both filters need a join.
    """
    candidates, _ = split_by_bloom_filter(docs, target_ids)
    ids = target_ids.select("doc_id")
    ambiguous, confirmed = split_by_bloom_filter(
        candidates, candidates.select("doc_id").join(ids, "doc_id", "anti")
    )
    return confirmed.unionByName(ambiguous.join(ids, "doc_id", "semi"))
