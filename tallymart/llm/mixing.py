"""Mixing sources to target weights by repeating or thinning out their documents, in plain SQL."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    expr,
    get,
    greatest,
    isnull,
    least,
    lit,
    struct,
    substring,
    try_divide,
    when,
    zeroifnull,
)

from tallymart.llm.frames import uniform, unwrap_rows, wrap_rows
from tallymart.llm.words import word_count
from tallymart.operators.relational import lookup_join, with_preceding_weight
from tallymart.scratch import materialize, temporary_folder

# Adds a column ``weight`` to a table with one row per ``source``.
type Weights = Callable[[DataFrame], DataFrame]

# Sources are ranked apart from each other if their names differ in so many leading characters.
RANKING_PREFIX = 8


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Weights by the name of the source, and ``default`` for sources that are not named."""

    def weigh(sources: DataFrame) -> DataFrame:
        weight = when(isnull("source"), float(weights.get(None, default)))
        for source in sorted(weights.keys() - {None}):
            weight = weight.when(col("source") == source, float(weights[source]))
        return sources.withColumn("weight", weight.otherwise(float(default)))

    return weigh


def cyclic_weights(cycle: Sequence[float]) -> Weights:
    """The weights of ``cycle`` again and again, along the sources by code point, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        band = struct(isnull("source"), substring("source", 1, RANKING_PREFIX))
        listed = sources.withColumn("list", lit(0))
        ranked = with_preceding_weight(listed, "list", band, ["source"], lit(1))
        turn = (col("weight_ahead") % len(cycle)).cast("int")
        weight = get(lit([float(weight) for weight in cycle]), turn)
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """The mix itself: every row of ``docs``, unchanged, as often as :func:`with_copies` says."""
    drawn = _sample_copy_counts(docs, weights, share, max_rate, size, seed)
    return unwrap_rows(
        drawn.select("row", explode(array_repeat(lit(0), col("copies"))))
    )


def with_copy_counts(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_rate: float = 3.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, the ``source_size``, ``target`` and ``rate`` of the source, and ``copies``.

    A document is taken ``floor(rate)`` times, and once more with the fraction of the rate as its
    probability. That draw is a hash of ``seed``, ``source`` and ``doc_id``, so reruns agree however
    the rows are partitioned. ``size`` defaults to the words of ``text``.

    A null source is a source of its own, and a null text or size counts as 0. Repeated rows each
    count and draw alike, as do the rows of a source that have no id. Other columns are carried
    along, except any named like the five results. No rows give no rows. ``docs`` is read twice.
    """
    drawn = _sample_copy_counts(docs, weights, share, max_rate, size, seed)
    return unwrap_rows(drawn, "size", "source_size", "target", "rate", "copies")


def compute_sampling_rates(
    sized: DataFrame, weights: Weights, share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """For each ``source`` of rows with a ``size``: ``source_size``, ``target`` and ``rate``.

    The targets share ``share`` times the size of all rows by weight. A target stops at ``max_rate``
    times the size of its source, and the excess is shared by the others, until none is above. If
    all stop, the mix is smaller than asked. A source without size or positive weight has rate 0.
    """
    if share < 0 or max_rate < 0:
        raise ValueError("share and max_rate must not be negative")
    most = col("source_size") * float(max_rate)
    weight = greatest("weight", lit(0.0))
    with temporary_folder(sized.sparkSession) as folder:
        sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = materialize(weights(materialize(sizes, folder)), folder)
        level = 0.0
        while True:
            stopped = weight * level >= most
            left = F.sum("source_size") * float(share) - F.sum(
                when(stopped, most).otherwise(0)
            )
            raised = sources.agg(
                try_divide(left, F.sum(when(~stopped, weight)))
            ).first()[0]
            if raised is None or not raised > level:
                break
            level = raised
        target = least(weight * level, most)
        rate = least(
            zeroifnull(try_divide(target, "source_size")), lit(float(max_rate))
        )
        return materialize(
            sources.select(
                "source", "source_size", target.alias("target"), rate.alias("rate")
            )
        )


def _sample_copy_counts(
    docs: DataFrame,
    weights: Weights,
    share: float,
    max_rate: float,
    size: Column | None,
    seed: int,
) -> DataFrame:
    sized = wrap_rows(
        docs,
        source=col("source"),
        size=word_count() if size is None else zeroifnull(size).cast("long"),
        draw=uniform("source", "doc_id", seed=seed),
    )
    rated = lookup_join(
        sized,
        compute_sampling_rates(sized, weights, share, max_rate),
        ["source"],
        ["draw"],
    )
    return rated.withColumn(
        "copies", expr("int(rate) + int(draw < rate - floor(rate))")
    )
