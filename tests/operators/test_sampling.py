import math
from collections import Counter

from tallymart.operators.places import sample_places_by_country
from tallymart.queries.places import stratified_place_sample
from tests import brute_force
from tests.helpers import rows


def test_stratified_sample_selects_ten_percent_per_country_with_full_series(
    spark, data_dir
):
    totals = brute_force.totals(data_dir)
    stratum_sizes = Counter(country for country, _ in totals)
    sample = rows(stratified_place_sample(spark, data_dir))
    assert Counter(row[:3] for row in sample) == Counter(
        (country, i + 1, size)
        for country, size in stratum_sizes.items()
        for i in range(math.ceil(size / 10))
    )
    day_counts = {
        (country, province): day_count for country, _, _, province, day_count in sample
    }
    assert len(day_counts) == len(sample)
    assert day_counts == {place: len(totals[place]) for place in day_counts}


def test_sample_is_deterministic_per_seed_and_uniform_across_names(spark):
    places_df = spark.range(5000).selectExpr(
        "'Ardel' AS country_region", "string(id) province_state"
    )
    sample = rows(sample_places_by_country(places_df, seed=1))
    assert sample == rows(sample_places_by_country(places_df.repartition(5), seed=1))
    assert sample != rows(sample_places_by_country(places_df, seed=2))
    bucket_counts = Counter(int(province) // 1000 for _, province, *_ in sample)
    assert all(70 < bucket_counts[bucket] < 130 for bucket in range(5))
