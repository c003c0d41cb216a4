"""Publish the loaded series as a star schema: daily facts and a place dimension with stable ids."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, shiftright

from tallymart.errors import VerificationError
from tallymart.functions.dates import month_key, date_to_month_key
from tallymart.functions.names import COUNTRY, PLACE_COLUMNS, PROVINCE, place_hash
from tallymart.operators.marts import get_max_populations
from tallymart.operators.relational import (
    lookup_join,
    null_safe_join,
    with_preceding_weight,
)
from tallymart.operators.series import steps
from tallymart.plans.layout import Measure
from tallymart.plans.totals import WarehouseTotals
from tallymart.sources.warehouse import Load, Snapshot, Warehouse

# New places get ids in hash order, bucketed by this many leading bits of the hash.
NUMBERING_BITS = 12


def publish_star(
    warehouse: Warehouse, measure: Measure, countries: DataFrame, populations: DataFrame
) -> None:
    """Atomically refresh ``measure.places`` and ``measure.facts`` from the stage layer.

    A place's surrogate key is permanent, even if a reload removes all its totals; region and
    population are looked up on every run. Facts are rewritten from the earliest month that changed
    since the last run. Nothing is published if :func:`verify_star` fails.
    """
    with warehouse.load() as load:
        first_month = _first_changed_month(load, measure)
        first_day = date(*divmod(first_month, 100), 1)
        totals = WarehouseTotals(load, measure, first_day)
        # Month-end rows cover every place with a total, so only the facts need daily rows.
        place_keys = load.materialize(totals.months().select(*PLACE_COLUMNS).distinct())
        place_ids = load.materialize(_assign_surrogate_keys(load, measure, place_keys))
        regions = countries.select(COUNTRY, "world_region").dropna(subset=COUNTRY)
        with_region = lookup_join(
            place_ids, regions, [COUNTRY], spread_by=[PROVINCE], how="left"
        )
        places = null_safe_join(
            with_region, get_max_populations(populations), PLACE_COLUMNS, "left"
        )
        facts = steps(
            null_safe_join(totals.series(), place_ids, PLACE_COLUMNS, "left")
        ).select(
            "place_id",
            "obs_date",
            "value",
            "new_count",
            month_key("obs_date").alias("obs_month"),
        )
        load.replace(measure.places, places)
        load.replace_from(measure.facts, facts, first_month)
        verify_star(load, measure, first_month)


def verify_star(snapshot: Snapshot, measure: Measure, first_month: int = 0) -> None:
    """Raise on duplicate or null place ids, or on orphaned facts from ``first_month`` onward."""
    place_ids = snapshot.read(measure.places).select("place_id")
    if (
        not place_ids.groupBy("place_id")
        .count()
        .filter("count > 1 OR place_id IS NULL")
        .isEmpty()
    ):
        raise VerificationError(
            f"Not every place of {measure.places} has an id of its own"
        )
    referenced_ids = (
        snapshot.read(measure.facts)
        .filter(col("obs_month") >= first_month)
        .select("place_id")
    )
    if not referenced_ids.distinct().join(place_ids, "place_id", "anti").isEmpty():
        raise VerificationError(f"{measure.facts} has facts without a place")


def summarize_places(snapshot: Snapshot, measure: Measure) -> DataFrame:
    """Join the place dimension to each place's fact row count and ``new_count`` sum."""
    facts_by_place = snapshot.read(measure.facts).groupBy("place_id")
    fact_stats = facts_by_place.agg(
        count("*").alias("fact_rows"), F.sum("new_count").alias("new_count")
    )
    places = snapshot.read(measure.places)
    return places.join(fact_stats, "place_id").select(
        *places.columns, "fact_rows", "new_count"
    )


def _first_changed_month(load: Load, measure: Measure) -> int:
    """Return the earliest month changed since the last run and record the partition versions."""
    versions = load.versions(measure.stage) | load.versions(measure.reports)
    published_versions = load.notes.get(str(measure.facts))
    load.notes[str(measure.facts)] = versions
    if published_versions is None:
        return date_to_month_key(date.min)
    changed_keys = [
        int(key) for key, _ in versions.items() ^ published_versions.items()
    ]
    months = [
        key if key <= date_to_month_key(date.max) else key // 100
        for key in changed_keys
    ]
    return min(months, default=date_to_month_key(date.max))


def _assign_surrogate_keys(
    load: Load, measure: Measure, places: DataFrame
) -> DataFrame:
    """Return existing places with their ids, plus new places with sequential ids after the max."""
    existing = places.withColumn("place_id", lit(0).cast("long")).filter("false")
    if load.has(measure.places):
        existing = load.read(measure.places).select(*existing.columns)
    max_id = existing.agg(F.max("place_id")).first()[0] or 0
    new_places = null_safe_join(places, existing, PLACE_COLUMNS, "anti").withColumn(
        "after", lit(max_id)
    )
    bucket = shiftright(place_hash(), 64 - NUMBERING_BITS)
    numbered = with_preceding_weight(
        new_places, "after", bucket, [place_hash(), *PLACE_COLUMNS], lit(1)
    )
    return existing.union(
        numbered.selectExpr(*PLACE_COLUMNS, "after + weight_ahead + 1 AS place_id")
    )
