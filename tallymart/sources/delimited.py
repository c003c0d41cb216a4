"""Read and write delimited text files with a header row, preserving field values exactly."""

import csv
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tallymart.errors import LayoutError

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

RAGGED_LINE = "ragged_line"

# Spark's default format truncates timestamps to milliseconds.
OUTPUT_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


@dataclass(frozen=True)
class CsvFormat:
    """Settings for UTF-8 CSV with a header row and embedded quotes escaped by doubling.

    Set ``multi_line`` only if quoted fields contain line breaks. It makes files non-splittable,
    so such data should be spread across many files.
    """

    separator: str = ","
    multi_line: bool = False

    @property
    def options(self) -> dict[str, str | bool]:
        """Spark CSV options for this format, shared by readers and writers."""
        return {
            "header": True,
            "sep": self.separator,
            "escape": '"',
            # The default value drops NUL characters inside quoted fields.
            "charToEscapeQuoteEscaping": '"',
            "multiLine": self.multi_line,
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
            "emptyValue": "",
        }


def read_raw_header(spark: SparkSession, path: str, csv_format: CsvFormat) -> list[str]:
    """Return the fields of a file's first non-blank line."""
    first_split_df = spark.read.text(path).filter("_metadata.file_block_start = 0")
    first_line = first_split_df.filter("trim(value) != ''").first()
    if first_line is None:
        raise LayoutError(f"{path} has no header")
    header_line = first_line.value.removeprefix(BYTE_ORDER_MARK)
    return next(csv.reader([header_line], delimiter=csv_format.separator))


def read_header(spark: SparkSession, path: str, csv_format: CsvFormat) -> list[str]:
    """Return a file's column names, raising on duplicates that Spark would otherwise rename."""
    names = read_raw_header(spark, path, csv_format)
    duplicates = [name for name, n in Counter(map(str.lower, names)).items() if n > 1]
    if duplicates:
        raise LayoutError(f"{path} has these headers more than once: {duplicates}")
    return names


def make_unique_names(headers: Sequence[str]) -> list[str]:
    """Return unique column names by suffixing empty or duplicate headers with their position."""
    counts = Counter(map(str.lower, headers))
    names = []
    for ordinal, header in enumerate(headers, start=1):
        candidates = (f"{header or 'column'}{'_' * n}{ordinal}" for n in count(1))
        available = (name for name in candidates if name.lower() not in counts)
        names.append(
            header if header and counts[header.lower()] == 1 else next(available)
        )
    return names


def read_csv(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    schema: StructType | None = None,
    strict: bool = True,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header.

    Columns are strings unless ``schema`` is given, and empty fields are null. Spark maps fields by
    position, so each file's header is validated against the schema. A malformed record fails a
    ``strict`` read; otherwise its malformed fields are set to null.
    """
    if schema is None:
        schema = _string_schema(read_header(spark, path, csv_format))
    reader = spark.read.options(**csv_format.options)
    return reader.csv(
        path, schema, enforceSchema=False, mode="FAILFAST" if strict else None
    )


def read_csv_with_ragged_lines(
    spark: SparkSession, path: str, csv_format: CsvFormat
) -> DataFrame:
    """Read strings like :func:`read_csv`, adding the corrupt record column ``ragged_line``.

    The column holds the raw line for records with too few or too many fields, and null otherwise.
    """
    schema = _string_schema([*read_header(spark, path, csv_format), RAGGED_LINE])
    # Disable column pruning so the parser also detects missing fields in unused columns.
    reader = spark.read.options(**csv_format.options, columnPruning=False)
    return reader.csv(
        path, schema, enforceSchema=False, columnNameOfCorruptRecord=RAGGED_LINE
    )


def read_untidy_csv(spark: SparkSession, path: str, csv_format: CsvFormat) -> DataFrame:
    """Read CSV permissively as strings, naming columns with :func:`make_unique_names`.

    Missing fields are null and extra fields are dropped. Headers are validated across the files
    of a directory only if no column was renamed.
    """
    headers = read_raw_header(spark, path, csv_format)
    names = make_unique_names(headers)
    reader = spark.read.options(**csv_format.options)
    return reader.csv(path, _string_schema(names), enforceSchema=names != headers)


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def write_csv(df: DataFrame, path: str, csv_format: CsvFormat = CsvFormat()) -> None:
    """Write ``df`` as CSV with a header in each part file. Fails if ``path`` already exists."""
    df.write.options(
        **csv_format.options, timestampNTZFormat=OUTPUT_TIMESTAMP_FORMAT
    ).csv(path)
