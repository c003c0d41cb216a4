"""Join and ranking helpers that handle null keys and data skew."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tallymart.functions.names import quoted

# Average in-memory size of a field, excluding its string content.
FIELD_BYTES = 12

FACTS_PER_SALT = 20_000

# Caps the broadcast list of salted keys. Any key cut off has under 1 / MAX_HOT_KEYS of the facts.
MAX_HOT_KEYS = 10_000

# Maximum number of 64-bit words in the Bloom filter built by :func:`split_by_bloom_filter`.
BLOOM_WORDS = 1 << 20
BLOOM_BITS_PER_KEY = 3


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name; ``fill_missing`` fills missing columns with null.

    Each union re-analyses its inputs, so they are combined as a balanced tree instead of a chain.
    """
    first, *rest = dfs = list(dfs)
    if not rest:
        return first
    middle = len(dfs) // 2
    left, right = (
        union_all(half, fill_missing) for half in (dfs[:middle], dfs[middle:])
    )
    return left.unionByName(right, allowMissingColumns=fill_missing)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join with null-safe equality on the join keys."""
    right_aliases = {key: f"__right_{key}" for key in keys}
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(right_aliases[key])}" for key in keys
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), expr(condition), how)
    return joined.drop(*right_aliases.values())


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of ``df`` by scanning its rows.

    Spark's own estimate is based on file size, and rows with repeated place names compress about
    100x in Parquet.
    """
    row_bytes = lit(FIELD_BYTES * len(df.columns))
    for field in df.schema:
        if isinstance(field.dataType, StringType | ArrayType | MapType | StructType):
            row_bytes += zeroifnull(
                octet_length(col(quoted(field.name)).cast("string"))
            )
    return df.select(F.sum(row_bytes)).first()[0] or 0


def fits_broadcast(df: DataFrame, row_count: int = 0) -> bool:
    """Whether the measured size of ``frame`` is within ``spark.sql.autoBroadcastJoinThreshold``.

    It is not read if its number of ``rows`` is given and already rules that out.
    """
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        row_count * FIELD_BYTES * len(df.columns) <= threshold
        and estimate_size_in_bytes(df) <= threshold
    )


def split_by_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with and without a matching key in ``lookup``.

    The lookup keys are scanned to estimate their size, so they should be cheap to read again. If
    they can be broadcast, ``df`` is not shuffled. Otherwise they are deduplicated before the join.
    """
    keys_df = lookup.select(*keys)
    keys_df = (
        broadcast(keys_df)
        if fits_broadcast(keys_df)
        else keys_df.distinct().hint("merge")
    )
    return split_by_join(df, keys_df)


def split_by_join(df: DataFrame, keys_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into matched and unmatched rows, joining on all columns of ``keys_df``."""
    keys = keys_df.columns
    return null_safe_join(df, keys_df, keys, "semi"), null_safe_join(
        df, keys_df, keys, "anti"
    )


def prefilter_if_broadcastable(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Filter ``df`` to the keys in ``lookup`` if they can be broadcast, else return it unchanged.

    Use this when extra rows do not affect the result and cost less to process than a shuffle join.
    """
    keys_df = lookup.select(*keys)
    if fits_broadcast(keys_df, row_count):
        return null_safe_join(df, broadcast(keys_df), keys, "semi")
    return df


def split_by_bloom_filter(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], num_words: int = BLOOM_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose keys may be in ``lookup`` and rows whose keys definitely aren't.

    ``df`` is never shuffled: it probes a broadcast Bloom filter of bounded size. The false positive
    rate grows with the number of lookup keys. Key types must match on both sides.
    """
    hash_sql = f"xxhash64({', '.join(map(quoted, keys))})"
    bits = (
        f"int(shiftright(__digest, {58 - 6 * n}) & 63)"
        for n in range(BLOOM_BITS_PER_KEY)
    )
    mask_sql = " | ".join(f"shiftleft(1L, {bit})" for bit in bits)

    def with_bloom_mask(rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("__digest", expr(hash_sql))
        return rows.selectExpr(
            "*", f"pmod(__digest, {num_words}) AS __word", f"{mask_sql} AS __mask"
        )

    bloom = (
        with_bloom_mask(lookup).groupBy("__word").agg(bit_or("__mask").alias("__bits"))
    )
    probed = with_bloom_mask(df).join(broadcast(bloom), "__word", "left")
    may_match = expr("(coalesce(__bits, 0L) & __mask) = __mask")
    columns = list(map(quoted, df.columns))
    return probed.filter(may_match).select(*columns), probed.filter(~may_match).select(
        *columns
    )


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``facts`` to ``lookup`` on keys that may be skewed.

    The lookup is scanned to estimate its size, so it should be cheap to read twice. If it can be
    broadcast, the facts are not shuffled; otherwise this falls back to :func:`salted_join`.
    """
    if fits_broadcast(lookup):
        return null_safe_join(facts, broadcast(lookup), keys, how)
    return salted_join(facts, lookup, keys, spread_by, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    facts_per_salt: int = FACTS_PER_SALT,
) -> DataFrame:
    """Perform a shuffle join, salting each hot key in proportion to its fact count.

    The salt is a hash of the ``spread_by`` columns. Only the lookup rows of hot keys are
    replicated, once per salt. Detecting the hot keys takes an extra pass over the facts.
    """
    salt_counts = facts.groupBy(*keys).agg(
        ceil(count("*") / facts_per_salt).alias("__salts")
    )
    hot_keys = (
        salt_counts.filter("__salts > 1").orderBy(desc("__salts")).limit(MAX_HOT_KEYS)
    )
    local_hot_keys = facts.sparkSession.createDataFrame(
        hot_keys.toArrow(), hot_keys.schema
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return null_safe_join(df, broadcast(local_hot_keys), keys, "left").fillna(
            {"__salts": 1}
        )

    salted = with_salt_count(facts).withColumn(
        "__salt", pmod(xxhash64(*spread_by), "__salts")
    )
    replicated = with_salt_count(lookup).withColumn(
        "__salt", expr("explode(sequence(0, __salts - 1))")
    )
    joined = null_safe_join(
        salted, replicated.drop("__salts").hint("merge"), [*keys, "__salt"], how
    )
    return joined.drop("__salts", "__salt")


def with_preceding_weight(
    df: DataFrame,
    group: str,
    band: Column,
    order: Sequence[Column | str],
    weight: Column,
) -> DataFrame:
    """Add ``weight_ahead`` (the summed weight of the group's preceding rows) and ``group_weight``.

    A window partitioned only by group would sort a large group in a single task. Instead, ``band``
    splits it into range buckets that are sorted independently, and the group-level window sees one
    row per band. ``band`` must be non-decreasing along ``order``. ``df`` is scanned twice.
    """
    banded = df.withColumns({"__band": band, "__weight": weight})
    group_window = Window.partitionBy(group)
    band_offsets = (
        banded.groupBy(group, "__band")
        .agg(F.sum("__weight").alias("__weight"))
        .select(
            group,
            "__band",
            _sum_preceding_weights(group_window.orderBy("__band")).alias(
                "__before_band"
            ),
            F.sum("__weight").over(group_window).alias("group_weight"),
        )
    )
    offset_in_band = _sum_preceding_weights(
        Window.partitionBy(group, "__band").orderBy(*order)
    )
    return (
        null_safe_join(banded, band_offsets, [group, "__band"])
        .withColumn("weight_ahead", col("__before_band") + offset_in_band)
        .drop("__band", "__weight", "__before_band")
    )


def _sum_preceding_weights(window) -> Column:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum("__weight").over(running_window) - col("__weight")
