"""Test chunked BPE encoding against unchunked encoding, and the round trip back to bytes."""

import random

import pytest
import tiktoken
from pyspark.sql.functions import col

from tallyhouse.llm import bpe
from tallyhouse.llm.queries import RANK_FILE
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    generate_prose,
)
from tests.support.results import assert_same_rows, get_shuffled_columns
from tests.support.tables import make_df


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(RANK_FILE)


@pytest.fixture(scope="module")
def encode_whole(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "whole", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def run_round_trip(spark, rows, vocabulary, *sizes) -> list[dict]:
    encoded_df = bpe.encode(make_documents_df(spark, rows), vocabulary, *sizes)
    actual = collect_and_check_passthrough(
        encoded_df.withColumn("bytes", bpe.decode_tokens(col("token_ids"), vocabulary))
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in actual], rows)
    assert all(row["bytes"] == (row["text"] or "").encode() for row in actual)
    return actual


@pytest.mark.parametrize("sizes", [(12, 12), (37, 16)])
def test_chunk_boundaries_do_not_change_token_ids(
    spark, vocabulary, encode_whole, sizes
):
    rng = random.Random(sizes[0])
    fragments = [
        "the",
        " of",
        "'s",
        "'re",
        "'",
        "l",
        "!",
        " ",
        "\n",
        "\n\n",
        "12",
        "é",
        "😀",
        "漢字",
    ]
    fragments += ["\x1c", "\x85", "\xa0", "<|endoftext|>", "a" * 50, " " * 30]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(300)]
    for row in run_round_trip(spark, list(enumerate(texts)), vocabulary, *sizes):
        assert row["token_ids"] == encode_whole(row["text"])


def test_edge_case_rows(spark, vocabulary, encode_whole):
    long_text = generate_prose(1, 100_000)
    rows = [
        (None, long_text),
        *[(1, long_text)] * 2,
        (1, "ab" * 100_000),
        (2, None),
        (3, ""),
    ]
    rows.append((4, " " * 1_100_000 + "a"))
    for row in run_round_trip(spark, rows, vocabulary):
        assert row["doc_id"] == 4 or row["token_ids"] == encode_whole(row["text"] or "")


def test_long_text_is_distributed_across_tasks_in_one_shuffle(
    spark, vocabulary, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(bpe, "staged", lambda df: staged_dfs.append(df) or df)
    bpe.encode(
        make_df(spark, [(1, generate_prose(1, 200))], "doc_id long, text string"),
        vocabulary,
        37,
        16,
    )
    (chunks_df,) = staged_dfs
    (shuffled_columns,) = get_shuffled_columns(chunks_df)
    assert {"piece", "text"} <= shuffled_columns and chunks_df.count() > 20


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("copies, shuffles", [(2, 2), (101, 3)])
def test_token_ids_are_reshuffled_only_for_hot_keys(
    spark, vocabulary, encode_whole, copies, shuffles
):
    rows = [
        *[(1, generate_prose(1, 50))] * copies,
        (1, generate_prose(2, 50)),
        (None, generate_prose(3, 50)),
        (2, None),
    ]
    encoded_df = bpe.encode(
        make_df(spark, rows, "doc_id long, text string"), vocabulary, 37, 16
    )
    assert len(get_shuffled_columns(encoded_df)) == shuffles
    actual = [
        (doc_id, text, tuple(token_ids))
        for doc_id, text, token_ids in encoded_df.collect()
    ]
    assert_same_rows(
        actual, [(*row, tuple(encode_whole(row[1] or ""))) for row in rows]
    )


def test_unknown_ids_decode_to_null(spark, vocabulary):
    token_ids_df = make_df(
        spark, zip([[0], [], None, [0, None], [-1], [10**6]]), "ids array<int>"
    )
    actual = [
        row[0]
        for row in token_ids_df.select(
            bpe.decode_tokens(col("ids"), vocabulary)
        ).collect()
    ]
    assert actual == [vocabulary.tokens[0], b"", None, None, None, None]


def test_empty_table(spark, vocabulary):
    assert run_round_trip(spark, [], vocabulary) == []
