"""Byte-level prediction by partial matching (PPM), with the context trie stored as two tables.

A byte is predicted from the longest context in which it was observed. Backing off from a longer
context incurs an escape probability, estimated by method C (Moffat, 1990), and excludes that
context's bytes from the shorter ones. Below the empty context, the distribution is uniform over
all non-excluded bytes.

A trie edge is a context followed by a byte, packed into an integer with a leading sentinel 1 bit.
Dropping its last byte gives the context's node.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    count,
    get,
    lit,
    log10,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
)

from tallyhouse.llm.corpus import staged
from tallyhouse.llm.token_sums import Tokenizer, count_tokens
from tallyhouse.operators.joins import flag_matches, lookup_join

# This byte never occurs in valid UTF-8, so it can mark both the start and the end of a text.
BOUNDARY_MARKER = b"\xff"
ALPHABET_SIZE = 256
MAX_ORDER = 6


def _extract_max_order_edges(texts: pa.Array, order: int) -> pa.ListArray:
    """Return one edge per byte and end marker of each text, with ``order`` bytes of context."""
    normalized = [
        b" ".join(text.lower().split()) for text in texts.cast(pa.binary()).to_pylist()
    ]
    offsets = np.cumsum([0, *(len(text) + 1 for text in normalized)], dtype=np.int32)
    edges = np.empty(offsets[-1], np.int64)
    for text, start, stop in zip(normalized, offsets, offsets[1:]):
        edges[start:stop] = np.ndarray(
            stop - start, ">i8", BOUNDARY_MARKER * 7 + text + BOUNDARY_MARKER, strides=1
        )
    sentinel_bit = 1 << 8 * (order + 1)
    edges &= sentinel_bit - 1
    edges |= sentinel_bit
    return pa.ListArray.from_arrays(offsets, edges)


def edge_tokenizer(order: int) -> Tokenizer:
    """Return a tokenizer that emits trie edges for ASCII-lowercased, whitespace-normalized text."""
    return Tokenizer(partial(_extract_max_order_edges, order=order), "long")


def _backoff_edges(edge: Column, order: int) -> Column:
    """Return ``edge`` with its context truncated to the last ``order``, ..., 1, 0 bytes."""
    sentinel_bits = [1 << 8 * (length + 1) for length in range(order, -1, -1)]
    return array(*(edge.bitwiseAND(bit - 1).bitwiseOR(bit) for bit in sentinel_bits))


@dataclass(frozen=True)
class ContextTrie:
    """Unpruned context counts for an entire corpus.

    ``edges`` stores each ``edge`` with its ``count`` and ``depth``, the number of escapes needed to
    reach it. ``nodes`` stores each context's ``total`` count, its number of distinct ``symbols``,
    and ``excluded``, the combined count of those symbols in the next shorter context.
    """

    order: int
    edges: DataFrame
    nodes: DataFrame

    @classmethod
    def train(cls, docs: DataFrame, order: int) -> "ContextTrie":
        """Build the trie by counting every byte in each of its contexts of up to ``order`` bytes."""
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(f"order must lie between 0 and {MAX_ORDER}.")
        all_orders = posexplode(_backoff_edges(col("token"), order)).alias(
            "depth", "edge"
        )
        edges = staged(
            count_tokens(docs, edge_tokenizer(order))
            .select(all_orders, "count")
            .groupBy("depth", "edge")
            .agg(F.sum("count").alias("count"))
        )
        backoff_edge = get(_backoff_edges(col("edge"), order), col("depth") + 1)
        backoff_counts = edges.select(
            col("edge").alias("shorter"), col("count").alias("count_below")
        )
        nodes = (
            lookup_join(
                edges.withColumn("shorter", backoff_edge), backoff_counts, "shorter"
            )
            .groupBy(shiftright("edge", 8).alias("node"))
            .agg(
                F.sum("count").alias("total"),
                count("*").alias("symbols"),
                F.sum("count_below").alias("excluded"),
            )
        )
        return cls(order, edges, staged(nodes))

    def longest_counts(self) -> DataFrame:
        """Return ``token`` and ``count`` for the maximum-order edges."""
        return self.edges.filter(col("depth") == 0).select(
            col("edge").alias("token"), "count"
        )

    def with_scores(self, tokens: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of each ``token``'s last byte given its context."""
        flagged = flag_matches(
            tokens, self.longest_counts(), "token", "seen", unique=True
        )
        backoff_path = when(col("seen"), array("token")).otherwise(
            _backoff_edges(col("token"), self.order)
        )
        steps = flagged.select("token", posexplode(backoff_path).alias("depth", "edge"))
        steps = lookup_join(steps, self.edges.select("edge", "count"), "edge")
        steps = lookup_join(
            steps.withColumn("node", shiftright("edge", 8)), self.nodes, "node"
        )
        step = struct("depth", "count", "total", "symbols", "excluded")
        sorted_steps = sort_array(collect_list(step))
        return (
            steps.fillna(0)
            .groupBy("token")
            .agg(_log_probability(sorted_steps).alias("score"))
        )


def _log_probability(steps: Column) -> Column:
    """Compute the log10 probability, backing off to shorter contexts until the byte is found."""

    def make_state(
        probability: Column, found: Column, excluded: Column, symbols: Column
    ) -> Column:
        return struct(
            probability.alias("chance"),
            found.alias("found"),
            excluded.cast("long").alias("excluded"),
            symbols.cast("long").alias("symbols"),
        )

    def back_off(acc: Column, step: Column) -> Column:
        escapes = step["symbols"] - acc["symbols"]
        denominator = step["total"] - acc["excluded"] + escapes
        found = step["count"] > 0
        factor = when(found, step["count"] / denominator).when(
            escapes > 0, escapes / denominator
        )
        probability = acc["chance"] * factor.otherwise(1.0)
        next_state = make_state(probability, found, step["excluded"], step["symbols"])
        return when(acc["found"], acc).otherwise(next_state)

    def finish(acc: Column) -> Column:
        n_candidates = when(acc["found"], 1).otherwise(ALPHABET_SIZE - acc["symbols"])
        return log10(acc["chance"] / n_candidates)

    return aggregate(
        steps, make_state(lit(1.0), lit(False), lit(0), lit(0)), back_off, finish
    )
