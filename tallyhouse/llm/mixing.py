"""Mix sources to target weights by Poisson resampling of their documents."""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    length,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    join_results,
    staged,
    text_or_empty,
    configure_session,
    temp_column_name,
)
from tallyhouse.operators.ordered import explode_series

MAX_BROADCAST_SOURCES = 100_000
MAX_BROADCAST_NAME_LENGTH = 256

# Above this sampling rate, exploding rows in place would overload the tasks that read the source.
MAX_IN_PLACE_RATE = 16

# Counts beyond this many standard deviations from the mean are too unlikely for a 53-bit draw.
MAX_STD_DEVIATIONS = 10


def compute_source_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    scale: float = 1.0,
    size: Column | None = None,
) -> DataFrame:
    """Return each ``source`` with its ``size``, target ``share`` and required sampling ``rate``.

    ``size`` is the per-document size, by default its character count plus one for the end marker.
    Shares are ``weights`` normalized over the sources present; unlisted sources get zero. Without
    ``weights``, shares are proportional to size ** (1 / ``temperature``), which upsamples small
    sources. The mix is ``scale`` times the input size. Null is treated as a regular source.
    """
    if temperature <= 0 or not all(
        0 <= x < math.inf for x in [scale, *(weights or {}).values()]
    ):
        raise ValueError(
            "temperature must be positive, and scale and weights finite and not less."
        )
    doc_size = length(text_or_empty()) + 1 if size is None else greatest(size, lit(0))
    source_sizes = staged(
        docs.groupBy("source").agg(F.sum(doc_size).cast("double").alias("size"))
    )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        cases = (
            when(col("source").eqNullSafe(name), float(x))
            for name, x in weights.items()
        )
        weight = coalesce(*cases, lit(0.0))
    weight = when(col("size") > 0, weight).otherwise(0.0)
    total_weight, total_size = source_sizes.agg(F.sum(weight), F.sum("size")).first()
    share = weight / (total_weight or 1.0)
    rate = coalesce(try_divide(share * scale * (total_size or 0.0), "size"), lit(0.0))
    return source_sizes.withColumns({"share": share, "rate": rate})


def mix_sources(
    docs: DataFrame, rates: DataFrame | None = None, seed: int = 0
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times (possibly zero) and shuffle.

    ``rates`` gives the mean per source and defaults to the output of ``compute_source_rates``. Adds
    ``copy`` (1-based) and ``shuffle_key``, the output sort key. Both depend only on ``seed``, the
    id and the text, so the mix is deterministic across reruns, task retries and partitionings.

    Null ids, texts and sources are treated as regular values. Duplicate rows each get the same
    copies. Other columns pass through unless they share a name with an added column.
    """
    configure_session(docs.sparkSession)
    rates = compute_source_rates(docs) if rates is None else rates
    source_count, max_name_length, max_rate = rates.agg(
        F.count("*"), F.max(octet_length(col("source").cast("string"))), F.max("rate")
    ).first()
    rate_lookup = rates.select(
        struct("source").alias("key"), "rate", _poisson_mass(col("rate")).alias("mass")
    )
    if (
        source_count <= MAX_BROADCAST_SOURCES
        and (max_name_length or 0) <= MAX_BROADCAST_NAME_LENGTH
    ):
        rate_lookup = broadcast(rate_lookup)
    hash_col = temp_column_name()
    count_col = temp_column_name()
    copy_col = temp_column_name()
    uniform = shiftrightunsigned(hash_col, 11) / float(1 << 53)
    with_counts = join_results(
        docs.withColumn(hash_col, xxhash64(lit(seed), "doc_id", text_or_empty())),
        struct("source"),
        rate_lookup,
        lambda result: {
            count_col: _poisson_quantile(uniform, result["rate"], result["mass"])
        },
    )
    if (max_rate or 0) > MAX_IN_PLACE_RATE:
        renamed = with_counts.toDF(
            *(temp_column_name() for _ in with_counts.columns[:-1]), count_col
        )
        replicated = explode_series(renamed, col(count_col), copy_col).toDF(
            *with_counts.columns, copy_col
        )
    else:
        copy_numbers = when(col(count_col) > 0, sequence(lit(1), count_col))
        replicated = with_counts.withColumn(copy_col, explode(copy_numbers))
    new_columns = {"copy": col(copy_col), "shuffle_key": xxhash64(hash_col, copy_col)}
    return (
        replicated.withColumns(new_columns)
        .drop(hash_col, count_col, copy_col)
        .orderBy("shuffle_key")
    )


def _accumulate_poisson_mass(
    rate: Column, predicate: Callable[[Column], Column]
) -> Column:
    """Sum the Poisson ``mass`` over the truncated support, advancing ``count`` on ``predicate``.

    ``count`` starts at the lower bound and increments whenever the cumulative mass satisfies
    ``predicate``. Masses are relative to the mass at the lower bound to avoid underflow at any rate.
    """
    margin = MAX_STD_DEVIATIONS * (sqrt(rate) + 1)
    lower_bound = greatest(floor(rate - margin), lit(0))

    def make_state(next_mass: Column, mass: Column, count: Column) -> Column:
        return struct(next_mass.alias("next"), mass.alias("mass"), count.alias("count"))

    def accumulate(acc: Column, count: Column) -> Column:
        mass = acc["mass"] + acc["next"]
        next_mass = acc["next"] * rate / (count + 1)
        return make_state(next_mass, mass, acc["count"] + predicate(mass).cast("long"))

    support = sequence(lower_bound, ceil(rate + margin))
    return aggregate(support, make_state(lit(1.0), lit(0.0), lower_bound), accumulate)


def _poisson_mass(rate: Column) -> Column:
    return _accumulate_poisson_mass(rate, lambda _: lit(False))["mass"]


def _poisson_quantile(uniform: Column, rate: Column, total_mass: Column) -> Column:
    """Return the smallest count whose cumulative probability exceeds ``uniform`` (inverse CDF)."""
    return _accumulate_poisson_mass(rate, lambda mass: mass <= uniform * total_mass)[
        "count"
    ]
