"""Helpers for building and checking small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support.results import records
from tests.support.tables import make_df

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "doc pos col count key row start stop rank token root rate a.b".split()
)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a three-partition DataFrame from (id, text) rows and add ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns that an operator must pass through unchanged."""
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def collect_and_check_passthrough(result_df: DataFrame) -> list[dict]:
    """Collect the rows, asserting that the passthrough columns are unchanged.

    Also asserts that the result has no internal or duplicate columns.
    """
    rows = records(result_df)
    assert all(row[name] == "extra" for row in rows for name in CONFLICTING_COLUMNS)
    assert not any(name.startswith("_") for name in result_df.columns)
    assert len(set(result_df.columns)) == len(result_df.columns)
    return rows


def collect_by_id(result_df: DataFrame, id_column: str = "doc_id") -> dict:
    """Return the rows from ``collect_and_check_passthrough``, keyed by ``id_column``."""
    return {row[id_column]: row for row in collect_and_check_passthrough(result_df)}


def generate_prose(seed: int, n_words: int) -> str:
    """Generate random words mixed with English stop words, without repeated phrases."""
    rng = random.Random(seed)

    def generate_word(position: int) -> str:
        if position % 4 == 0:
            return rng.choice(["the", "of", "and", "with"])
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8)))

    return " ".join(map(generate_word, range(n_words)))


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
