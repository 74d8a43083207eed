"""Column-level profiling of the core tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, grouping_id, inline

from tallyhouse.functions.sql_text import quoted
from tallyhouse.operators.joins import union_by_name
from tallyhouse.sources.schemas import CORE_TABLES, get_primary_key
from tallyhouse.sources.shop import Shop


def _profile_table(shop: Shop, table: str) -> DataFrame:
    """Profile all columns in one scan by counting rows per column value and aggregating the counts.

    The primary key is unique, so it is aggregated at table level and its values are never shuffled.
    """
    primary_key = get_primary_key(table)
    schema = CORE_TABLES[table]
    non_key_columns = schema.names[1:]
    value_counts = (
        shop.read(table)
        .groupingSets([[], *([name] for name in non_key_columns)], *non_key_columns)
        .agg(
            (grouping_id() == 2 ** len(non_key_columns) - 1).alias("whole"),
            count("*").alias("rows"),
            F.min(primary_key).alias("lowest"),
            F.max(primary_key).alias("highest"),
        )
    )
    row_count_sql = "coalesce(sum(rows) FILTER (WHERE whole), 0)"
    profile_exprs = []
    for position, field in enumerate(schema, start=1):
        name = field.name
        non_null_count_sql = f"coalesce(sum(rows) FILTER (WHERE {name} IS NOT NULL), 0)"
        stats = {
            "entity": quoted(table),
            "column_name": quoted(name),
            "place": position,
            "data_type": quoted(field.dataType.simpleString()),
            "row_total": row_count_sql,
            "null_count": (
                "0L"
                if name == primary_key
                else f"{row_count_sql} - {non_null_count_sql}"
            ),
            "distinct_count": (
                row_count_sql if name == primary_key else f"count({name})"
            ),
            "min_value": f"string(min({'lowest' if name == primary_key else name}))",
            "max_value": f"string(max({'highest' if name == primary_key else name}))",
        }
        profile_exprs.append(
            f"struct({', '.join(f'{sql} AS {alias}' for alias, sql in stats.items())})"
        )
    return value_counts.selectExpr(
        f"array({', '.join(profile_exprs)}) AS found"
    ).select(inline("found"))


def table_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the nine core tables: declared type, nulls, distinct count and range."""
    shop = Shop(spark, data_dir)
    return union_by_name(_profile_table(shop, table) for table in CORE_TABLES)
