"""Schema inference for delimited files without a declared schema."""

from pyspark.sql import DataFrame, SparkSession

from tallymart.functions.names import quoted
from tallymart.operators.profile import text_profile
from tallymart.sources.delimited import CsvFormat, read_untidy_csv
from tallymart.sources.tables import ensure_min_parallelism

# Maps each inferable Spark SQL type to its type category.
KIND_BY_TYPE = {
    "int": "integer",
    "bigint": "integer",
    "double": "number",
    "boolean": "boolean",
    "date": "date",
    "timestamp_ntz": "timestamp",
    "string": "text",
}


def read_inferred(
    spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
) -> DataFrame:
    """Read a file or directory, casting each column to the narrowest type that fits its values.

    Inference requires one full scan. Empty fields are null and compatible with any type, all-null
    columns remain strings, and timestamps are read without a time zone.
    """
    df = read_untidy_csv(spark, path, csv_format)
    return with_profiled_types(df, text_profile(ensure_min_parallelism(df, df.columns)))


def with_profiled_types(df: DataFrame, profile_df: DataFrame) -> DataFrame:
    """Cast an all-string DataFrame to the types inferred by ``text_profile``."""
    types = dict(profile_df.select("column_name", "inferred_type").collect())
    return df.selectExpr(
        *(
            f"CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}"
            for name in df.columns
        )
    )


def inferred_kinds(typed_df: DataFrame) -> list[str]:
    """Return the type category of each column in a :func:`read_inferred` result."""
    return [KIND_BY_TYPE[data_type] for _, data_type in typed_df.dtypes]
