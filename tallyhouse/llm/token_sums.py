"""Corpus token counts and per-document sums of token values.

The vocabulary grows with the corpus, so it is never collected in full. The most frequent tokens,
which make up nearly all of the text, are broadcast up to a fixed limit. The remaining rare tokens
are joined. The sums are exact regardless of that limit.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from tallyhouse.llm.corpus import KEY_TYPE, Stage, document_key, text_or_empty
from tallyhouse.operators.joins import lookup_join

Batches = Iterable[pa.RecordBatch]

MAX_BROADCAST_TOKENS = 1 << 18
MAX_BROADCAST_TOKEN_LENGTH = 64
MAX_BUFFERED_COUNTS_PER_TASK = 1 << 21


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer whose ``split`` maps an array of texts to token lists of SQL type ``kind``."""

    split: Callable[[pa.Array], pa.ListArray]
    kind: str


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return each distinct ``token`` and its ``count``."""

    def merge_counts(count_batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        grouped = pa.Table.from_batches(count_batches).group_by(
            "values", use_threads=False
        )
        sums = grouped.aggregate([("counts", "sum")])
        return sums.rename_columns(["token", "count"]).to_batches()

    def count_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            batch_counts = pc.value_counts(tokenizer.split(batch["text"]).flatten())
            buffer.append(pa.RecordBatch.from_struct_array(batch_counts))
            if sum(map(len, buffer)) >= MAX_BUFFERED_COUNTS_PER_TASK:
                yield from merge_counts(buffer)
                buffer = []
        if buffer:
            yield from merge_counts(buffer)

    texts = docs.select(text_or_empty().alias("text"))
    partial_counts = texts.mapInArrow(
        count_partition, f"token {tokenizer.kind}, count long"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("count"))


def get_frequent_tokens(counts: DataFrame, max_tokens: int) -> DataFrame:
    """Filter ``counts`` by the lowest frequency cutoff that leaves at most ``max_tokens`` rows."""
    frequency_bucket = floor(4 * log2("count"))
    short_tokens = counts.filter(
        octet_length(col("token").cast("string")) <= MAX_BROADCAST_TOKEN_LENGTH
    )
    running_total = 0
    for bucket, n_tokens in sorted(
        short_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        running_total += n_tokens
        if running_total > max_tokens:
            return short_tokens.filter(frequency_bucket > bucket)
    return short_tokens


def sum_by_document(
    docs: DataFrame,
    tokenizer: Tokenizer,
    frequent_tokens: DataFrame,
    with_values: Callable[[DataFrame], DataFrame],
    stage: Stage,
) -> DataFrame:
    """Return ``n_tokens`` and the sums of the columns added by ``with_values`` for each ``doc``.

    ``with_values`` receives distinct values of ``token`` and must return a row for each of them.
    ``frequent_tokens`` must come from ``get_frequent_tokens``, since its values are broadcast.
    """
    lookup_table = (
        with_values(frequent_tokens.select("token")).toArrow().combine_chunks()
    )
    value_cols = [name for name in lookup_table.column_names if name != "token"]
    broadcast_table = docs.sparkSession.sparkContext.broadcast(lookup_table)

    def sum_frequent_values(batches: Batches) -> Iterator[pa.RecordBatch]:
        vocabulary = broadcast_table.value["token"]
        values = {
            name: np.append(broadcast_table.value[name].to_numpy(), 0.0)
            for name in value_cols
        }
        for batch in batches:
            token_lists = tokenizer.split(batch["text"])
            tokens, offsets = token_lists.flatten(), token_lists.offsets.to_numpy()
            vocab_indices = (
                pc.index_in(tokens, value_set=vocabulary).fill_null(-1).to_numpy()
            )
            rare_positions = np.flatnonzero(vocab_indices < 0)
            rare_offsets = np.searchsorted(rare_positions, offsets).astype(np.int32)
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "n_tokens": np.diff(offsets).astype(np.int64),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, tokens.take(rare_positions)
                    ),
                    **{
                        name: np.add.reduceat(values[name][vocab_indices], offsets[:-1])
                        for name in value_cols
                    },
                }
            )

    schema_fields = [
        f"doc {KEY_TYPE}",
        "n_tokens long",
        f"rare array<{tokenizer.kind}>",
    ]
    frequent_sums = stage(
        docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
        .mapInArrow(
            sum_frequent_values,
            ", ".join([*schema_fields, *(f"{name} double" for name in value_cols)]),
        )
        .withColumn("row", monotonically_increasing_id())
    )
    broadcast_table.destroy()
    rare_tokens = frequent_sums.select("row", explode("rare").alias("token"))
    rare_sums = (
        lookup_join(
            rare_tokens,
            with_values(stage(rare_tokens.select("token").distinct())),
            "token",
            "inner",
        )
        .groupBy("row")
        .agg(struct(*(F.sum(name).alias(name) for name in value_cols)).alias("rest"))
    )
    totals = [
        (col(name) + coalesce(col("rest")[name], lit(0))).alias(name)
        for name in value_cols
    ]
    return (
        frequent_sums.join(rare_sums, "row", "left")
        .select("doc", "n_tokens", *totals)
        .dropDuplicates(["doc"])
    )
