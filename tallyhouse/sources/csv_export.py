"""Export flat DataFrames as CSV with minimal quoting."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, concat_ws, lit, replace, when

from tallyhouse.sources.files import Folder

EXPORT_POINTER_TEMPLATE = "_exports/{:06d}"
NEEDS_QUOTES_PATTERN = '[,"\n]'

# These options make Spark's output match ``format_csv_record``. Spark quotes records that start
# with the comment character, so it is set to a character that requires quoting anyway.
WRITER_OPTIONS = {
    "header": True,
    "escape": '"',
    "comment": ",",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _format_csv_field(col_name: str) -> Column:
    text = coalesce(col(col_name).cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(NEEDS_QUOTES_PATTERN), quoted).otherwise(text)


def format_csv_record(columns: Sequence[str]) -> Column:
    """Format ``columns`` as a single CSV record.

    Nulls and empty strings both become empty fields. Only values containing a comma, double quote
    or line feed are quoted.
    """
    return concat_ws(",", *[_format_csv_field(name) for name in columns])


def _cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast all columns to string and fill nulls with empty strings.

    Duplicate column names (case-insensitive) are suffixed with their 1-based position.
    """
    lowercase_names = [name.lower() for name in df.columns]
    output_names = [
        f"{name}_{index + 1}" if name.lower() in lowercase_names[:index] else name
        for index, name in enumerate(df.columns)
    ]
    positional_df = df.toDF(*[f"c{index}" for index in range(len(output_names))])
    string_df = positional_df.select(
        [col(name).cast("string") for name in positional_df.columns]
    )
    return string_df.fillna("").toDF(*output_names)


def export_csv(df: DataFrame, export_dir: str) -> str:
    """Write ``df`` as UTF-8 CSV files, each with a header, and return the output directory.

    Files are written to a new subdirectory of ``export_dir``. Once the write completes, a pointer
    file exposes it to ``get_latest_export_dir``. The previous export is kept for active readers.

    Quoting matches ``format_csv_record``, with two additional cases that readers would otherwise
    drop: a lone carriage return, and a record whose only field is empty.
    """
    target = Folder(df.sparkSession, export_dir)
    export_name = f"export-{uuid.uuid4().hex[:12]}"
    empty_value = '""' if len(df.columns) == 1 else ""
    writer = _cast_columns_to_string(df).write.options(
        **WRITER_OPTIONS, emptyValue=empty_value
    )
    writer.csv(f"{target.uri}/{export_name}")
    target.publish_text(
        EXPORT_POINTER_TEMPLATE.format(
            target.last_in_sequence(EXPORT_POINTER_TEMPLATE) + 1
        ),
        export_name,
    )
    return f"{target.uri}/{export_name}"


def get_latest_export_dir(spark: SparkSession, export_dir: str) -> str:
    """Return the directory of the latest completed export under ``export_dir``."""
    target = Folder(spark, export_dir)
    latest_version = target.last_in_sequence(EXPORT_POINTER_TEMPLATE)
    if latest_version == 0:
        raise FileNotFoundError(f"Nothing has been exported to {target.uri}.")
    return f"{target.uri}/{target.read_text(EXPORT_POINTER_TEMPLATE.format(latest_version))}"
