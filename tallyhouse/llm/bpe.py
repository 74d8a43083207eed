"""Distributed byte-level BPE that produces the same token ids as encoding each text in one pass.

Long texts are split into overlapping chunks, whose edges are pre-tokenized independently. An edge
may start inside a pre-token, but ``SPLIT_PATTERN`` resynchronizes within two pre-tokens. Adjacent
chunks therefore share boundaries later in their overlap and are stitched at the first one. BPE
merges never cross a boundary, so the resulting pieces can be encoded in separate tasks.
"""

import base64
import os
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    flatten,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
)

from tallyhouse.llm.corpus import (
    KEY_TYPE,
    join_results,
    document_key,
    staged,
    text_or_empty,
    configure_session,
    temp_column_name,
)

# Splits text into pre-tokens: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Boundaries this close to the edge of a chunk may be artifacts of chunking.
BOUNDARY_MARGIN_CHARS = 4

# tiktoken's regex engine overflows its stack on whitespace runs several times this long.
MAX_DIRECT_PIECE_LENGTH = 1 << 17

# Skew threshold: the maximum number of duplicate rows (same id and long text) left to one task.
MAX_COPIES_PER_TASK = 100


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes indexed by token id, which is also the merge rank."""

    tokens: tuple[bytes | None, ...]

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> "Vocabulary":
        """Load a ``.tiktoken`` rank file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The file is only required on the driver.
        """
        lines = (
            (Path(folder or os.environ["TOKENIZER_DIR"]) / file_name)
            .read_bytes()
            .splitlines()
        )
        by_id = {
            int(rank): base64.b64decode(token)
            for token, rank in map(bytes.split, lines)
        }
        return cls(tuple(by_id.get(rank) for rank in range(max(by_id) + 1)))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 16_384,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``token_ids``, the BPE encoding of the full ``text`` without special tokens.

    The chunk sizes only affect how work is distributed. A text that fits in a single chunk is
    encoded in its current partition, without a shuffle. Chunks whose overlap falls inside one
    pre-token are encoded together.

    Null or empty text yields an empty array. Every row is encoded regardless of its id, including
    duplicates. Other columns pass through; an existing ``token_ids`` column is overwritten.
    """
    if not 2 * BOUNDARY_MARGIN_CHARS < overlap_chars <= chunk_chars:
        raise ValueError(
            f"overlap_chars must be over {2 * BOUNDARY_MARGIN_CHARS} and at most chunk_chars."
        )
    configure_session(docs.sparkSession)
    is_long = octet_length(text_or_empty()) > chunk_chars + overlap_chars
    pieces = staged(_split_documents(docs.filter(is_long), chunk_chars, overlap_chars))
    encoded = (
        pieces.select(
            "doc", "piece", _encode_text(col("text"), vocabulary).alias("ids")
        )
        .groupBy("doc")
        .agg(flatten(_collect_ordered("ids", by="piece")).alias("ids"))
    )
    has_hot_key = not pieces.filter(col("copies") > MAX_COPIES_PER_TASK).isEmpty()
    long_docs = _with_token_ids(docs.filter(is_long), encoded, has_hot_key)
    short_docs = docs.filter(~is_long).withColumn(
        "token_ids", _encode_text(text_or_empty(), vocabulary)
    )
    return short_docs.union(long_docs)


def decode_tokens(token_ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode token ids to bytes; return null if the array is null or has a null or unknown id.

    A token may end mid-character, so only a complete text is guaranteed to be valid UTF-8.
    """

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = pa.array(vocabulary.tokens, pa.binary())
        for batch in batches:
            ids = batch.values
            in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens)))
            token_bytes = tokens.take(pc.if_else(in_range, ids, None))
            decoded = pc.binary_join(
                pa.ListArray.from_arrays(batch.offsets, token_bytes), b""
            )
            yield pc.if_else(batch.is_valid(), decoded, None)

    return arrow_udf(decode_batches, "binary")(token_ids)


def _collect_ordered(column: str, by: str) -> Column:
    return sort_array(collect_list(struct(by, column)))[column]


def _with_token_ids(
    docs: DataFrame, encoded: DataFrame, has_hot_key: bool
) -> DataFrame:
    """Join ``docs`` to their ``ids`` in ``encoded``, which is already partitioned by ``doc``.

    The join reuses that partitioning to avoid reshuffling the token ids. A second shuffle is only
    worthwhile for a hot key, where it lets Spark split the skewed partition across tasks.
    """
    if has_hot_key:
        return join_results(
            docs, document_key(), encoded, lambda row: {"token_ids": row["ids"]}
        )
    key_col = temp_column_name()
    ids_col = temp_column_name()
    joined = join_results(
        encoded.toDF(key_col, ids_col),
        col(key_col),
        docs.select(document_key().alias(key_col), "*"),
        lambda row: {name: row[name] for name in docs.columns},
    )
    return joined.withColumn("token_ids", col(ids_col)).drop(key_col, ids_col)


def _split_documents(
    docs: DataFrame, chunk_chars: int, overlap_chars: int
) -> DataFrame:
    """Return deduplicated ``doc``, ``piece``, ``text``, ``copies`` rows, shuffled across tasks.

    Finding split points only needs the chunk edges, so one task both chunks and stitches a text.
    """

    def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index, text in enumerate(batch["text"].to_pylist()):
                chunks = _split_into_chunks(text, chunk_chars, overlap_chars)
                pieces = _stitch_chunks(text, chunks, chunk_chars, overlap_chars)
                yield pa.record_batch(
                    {
                        "doc": batch["doc"].take([row_index] * len(pieces)),
                        "piece": np.arange(len(pieces)),
                        "text": pieces,
                    }
                )

    texts = docs.select(
        document_key().alias("doc"), make_valid_utf8("text").alias("text")
    )
    pieces = texts.mapInArrow(split_batches, f"doc {KEY_TYPE}, piece long, text string")
    return pieces.groupBy(pieces.columns).agg(count("*").alias("copies"))


def _split_into_chunks(
    text: str, chunk_chars: int, overlap_chars: int
) -> Iterator[str]:
    return (
        text[i : i + chunk_chars + overlap_chars]
        for i in range(0, len(text), chunk_chars)
    )


def _stitch_chunks(
    text: str, chunks: Iterable[str], chunk_chars: int, overlap_chars: int
) -> list[str]:
    """Split ``text`` at the first safe boundary, if any, shared by each pair of adjacent chunks."""
    split_points = []
    tail_start = chunk_chars - overlap_chars
    for chunk_index, (previous, chunk) in enumerate(pairwise(chunks), start=1):
        tail_offsets = {
            pos - overlap_chars for pos in _find_safe_boundaries(previous[tail_start:])
        }
        if shared := tail_offsets.intersection(
            _find_safe_boundaries(chunk[:overlap_chars])
        ):
            split_points.append(chunk_index * chunk_chars + min(shared))
    return [text[start:stop] for start, stop in pairwise([0, *split_points, len(text)])]


def _find_safe_boundaries(chunk: str) -> list[int]:
    """Return safe split offsets, skipping those after whitespace, which depend on lookahead."""
    ends = (match.end() for match in regex.finditer(SPLIT_PATTERN, chunk))
    safe_range = range(BOUNDARY_MARGIN_CHARS, len(chunk) - BOUNDARY_MARGIN_CHARS)
    return [end for end in ends if end in safe_range and not chunk[end - 1].isspace()]


def _encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        ranks = {
            token: rank
            for rank, token in enumerate(vocabulary.tokens)
            if token is not None
        }
        encoder, no_split_encoder = (
            tiktoken.Encoding(
                "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
            )
            for pattern in (SPLIT_PATTERN, r"(?s).+")
        )

        def encode_piece(piece: str) -> list[int]:
            if len(piece) <= MAX_DIRECT_PIECE_LENGTH:
                return encoder.encode_ordinary(piece)
            pre_tokens = regex.findall(SPLIT_PATTERN, piece)
            return [
                token
                for part in pre_tokens
                for token in no_split_encoder.encode_ordinary(part)
            ]

        for batch in batches:
            token_ids = [
                np.array(encode_piece(piece), np.int32) for piece in batch.to_pylist()
            ]
            yield pa.array(token_ids, pa.list_(pa.int32()))

    return arrow_udf(encode_batches, "array<int>")(make_valid_utf8(text))
