from datetime import date

from tallymart.sources.tables import create_local_df, ensure_min_parallelism
from tests.helpers import physical_plan, rows, setting, write_text


def test_local_df_preserves_declared_types(spark):
    values = [(None, None, None), (1, "Юля", date(2023, 1, 15))]
    df = create_local_df(spark, values, "id int, name string, day date")
    assert df.dtypes == [("id", "int"), ("name", "string"), ("day", "date")]
    assert rows(df) == values
    assert "LocalTableScan" in physical_plan(df)


def test_repartitions_only_scans_with_too_few_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    path = write_text(tmp_path / "lines.txt", "123456789\n" * parallelism)
    assert (
        "Exchange" in physical_plan(ensure_min_parallelism(spark.read.text(path)))
    ) == (parallelism > 1)
    with setting(spark, "spark.sql.files.maxPartitionBytes", "10"):
        assert "Exchange" not in physical_plan(
            ensure_min_parallelism(spark.read.text(path))
        )


def test_repartition_by_columns_preserves_duplicates_and_handles_special_names(spark):
    input_df = spark.range(60, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, NULL, 'Ardel') AS `Country.Region`",
        "string(id % 10) AS `1/31/20 ``x```",
    )
    repartitioned_df = ensure_min_parallelism(input_df, input_df.columns)
    assert "RoundRobinPartitioning" not in physical_plan(repartitioned_df)
    assert rows(repartitioned_df) == rows(input_df)
