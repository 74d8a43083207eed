"""Read CSV files as numbered lines and parse them into typed columns.

Spark's CSV reader is too permissive for a load that must account for every record: it accepts stray
quotes, signs, exponents and loosely formatted dates, and it drops line numbers. Lines are therefore
read as text and parsed with SQL expressions. Each record is one line. A field either contains no
double quotes or is fully quoted with inner quotes doubled. Empty unquoted fields are null, and
whitespace is not trimmed.
"""

from fnmatch import fnmatchcase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    split,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from tallyhouse.domain import UNKNOWN
from tallyhouse.functions.logic import first_match
from tallyhouse.functions.sql_text import case_when, quoted
from tallyhouse.session import materialize_as_parquet
from tallyhouse.sources.files import Folder
from tallyhouse.sources.schemas import CORE_TABLES, INPUT_TABLES

LINE_COLUMNS = INPUT_TABLES["csv_lines"].names

# Each table's columns in CSV field order. Header names are ignored.
FILE_LAYOUTS = {table: schema.names for table, schema in CORE_TABLES.items()} | {
    "customers": ["customer_id", "first_name", "last_name", "state"],
    "order_headers": [
        "order_id",
        "order_date",
        "customer_id",
        "order_status",
        "product_id",
        "seller_id",
    ],
    "payments": [
        "payment_id",
        "payment_date",
        "payment_mode",
        "payment_status",
        "order_id",
    ],
    "shippings": [
        "shipping_id",
        "order_id",
        "delivery_status",
        "shipping_date",
        "return_date",
    ],
}

# Default values for columns that are missing from the source files.
COLUMN_DEFAULTS = {"address": UNKNOWN}

# Files map to tables by file name prefix: either the table name or an alias listed here.
FILE_PREFIXES = {table: table for table in CORE_TABLES} | {
    "category": "categories",
    "orders": "order_headers",
    "shipping": "shippings",
}
CSV_FILE_PATTERNS = [
    f"*.[cC][sS][vV]{compression}" for compression in ("", ".gz", ".bz2")
]
NO_FILE = "no file"

FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
FIELD_PATTERNS_BY_TYPE = {
    LongType: r"-?[0-9]{1,18}",
    IntegerType: r"-?[0-9]{1,9}",
    DecimalType: r"-?[0-9]+(?:\.[0-9]+)?",
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def delivery_gaps(spark: SparkSession, csv_dir: str) -> dict[str, str]:
    """Map each skipped entry in ``csv_dir``, and each table with no input file, to a reason."""
    gaps, delivered_tables = {}, set()
    for file_name in Folder(spark, csv_dir).names():
        tables = {
            table
            for prefix, table in FILE_PREFIXES.items()
            if file_name.lower().startswith(prefix)
        }
        if not any(fnmatchcase(file_name, pattern) for pattern in CSV_FILE_PATTERNS):
            gaps[file_name] = "not read: not a CSV file"
        elif not tables:
            gaps[file_name] = "not read: named after no table"
        else:
            delivered_tables |= tables
    return gaps | {
        table: NO_FILE for table in CORE_TABLES if table not in delivered_tables
    }


def read_csv_folder(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Read the CSV files in ``csv_dir`` as numbered lines with the ``csv_lines`` schema.

    Large files are read in parallel splits. A line's number is its position within its split plus
    the line counts of preceding splits, so the window functions process only one row per split.
    """
    file_name = lower("_metadata.file_name")
    entity = first_match(
        [
            (file_name.startswith(prefix), table)
            for prefix, table in FILE_PREFIXES.items()
        ]
    )
    lines_df = materialize_as_parquet(
        spark.read.text(
            csv_dir, pathGlobFilter="{" + ",".join(CSV_FILE_PATTERNS) + "}"
        ).select(
            coalesce(entity, lit("unknown")).alias("entity"),
            "_metadata.file_name",
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("slot"),
            col("value").alias("raw_line"),
        ),
        partition_by="entity",
    )
    splits_df = lines_df.groupBy("file_name", "split").agg(
        count("*").alias("lines"), F.max("slot").alias("last_slot")
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    global_window = Window.orderBy("file_name", "split")
    offsets_df = splits_df.withColumns(
        {
            "line_no": F.sum("lines").over(file_window) - col("last_slot"),
            "line_id": F.sum("lines").over(global_window) - col("last_slot"),
        }
    )
    line_number_cols = {
        name: col(name) + col("slot") for name in ("line_no", "line_id")
    }
    # Safe to broadcast: one row per split is smaller than the listing Spark used to plan the scan.
    numbered_df = lines_df.join(
        broadcast(offsets_df), ["file_name", "split"]
    ).withColumns(line_number_cols)
    return numbered_df.select(LINE_COLUMNS)


def _split_raw_fields(line: Column) -> Column:
    """Split ``line`` into fields, preserving quotes. Return null if the quoting is invalid."""
    quoted_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({FIELD_PATTERN}),"), 1
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"), quoted_fields
    )


def _unquote_field(field: str) -> str:
    unquoted = f"""replace(substr({field}, 2, length({field}) - 2), '""', '"')"""
    return case_when(
        [(f"""startswith({field}, '"')""", unquoted), (f"{field} <> ''", field)]
    )


def _cast_field(field: str, dtype: DataType) -> str:
    """Build SQL that casts ``field`` to ``dtype``, yielding null if malformed or out of range."""
    if isinstance(dtype, StringType):
        return field
    pattern = quoted(rf"\A{FIELD_PATTERNS_BY_TYPE[type(dtype)]}\z")
    return case_when(
        [(f"{field} RLIKE {pattern}", f"try_cast({field} AS {dtype.simpleString()})")]
    )


def parse_records(lines_df: DataFrame, table: str) -> DataFrame:
    """Parse the CSV lines for ``table``, adding the table's typed columns and ``malformed``.

    ``malformed`` is null for valid records. Otherwise it describes the error in quoting, field
    count or field format.
    """
    layout = FILE_LAYOUTS[table]
    schema = CORE_TABLES[table]
    text_exprs = {name: quoted(default) for name, default in COLUMN_DEFAULTS.items()}
    text_exprs |= {
        name: _unquote_field(f"get(fields, {index})")
        for index, name in enumerate(layout)
    }
    error_rules = {
        "fields IS NULL": "wrong quoting",
        f"size(fields) <> {len(layout)}": "wrong field count",
    }
    error_rules |= {
        f"{name}_text IS NOT NULL AND {name} IS NULL": f"{name}: wrong form"
        for name in layout
    }
    malformed_expr = case_when(
        (condition, quoted(reason)) for condition, reason in error_rules.items()
    )
    return (
        lines_df.filter(f"entity = {quoted(table)} AND line_no <> 1")
        .withColumn("fields", _split_raw_fields(col("raw_line")))
        .selectExpr(
            "*", *[f"{text_exprs[name]} AS {name}_text" for name in schema.names]
        )
        .selectExpr(
            "*",
            *[
                f"{_cast_field(f'{c.name}_text', c.dataType)} AS {c.name}"
                for c in schema
            ],
        )
        .selectExpr(*LINE_COLUMNS, *schema.names, f"{malformed_expr} AS malformed")
    )
