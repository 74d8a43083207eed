"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    generate_prose,
)
from tests.support.results import assert_same_rows


def reference_substring_dedup(texts: list[str], window_size: int) -> list[list[str]]:
    seen, results = set(), []
    for text in texts:
        words, removed_indices = text.split(), set()
        for start in range(len(words) - window_size + 1):
            passage = tuple(words[start : start + window_size])
            if passage in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(passage)
        results.append(
            [word for index, word in enumerate(words) if index not in removed_indices]
        )
    return results


@pytest.mark.parametrize(("min_words", "anchor_words"), [(20, 8), (9, 2), (6, 6)])
def test_matches_sliding_window_reference(spark, as_if_large, min_words, anchor_words):
    """Use a small vocabulary and edited copies so that anchors appear in many contexts."""
    rng = random.Random(min_words)
    texts = ["x " * 70, "p q " * 40, "q p " * 15]
    for _ in range(120):
        source = rng.choice(texts).split()
        start = rng.randint(0, len(source))
        words = rng.choices("abcé", k=rng.randint(0, 40)) + source[start : start + 60]
        if words and rng.random() < 0.5:
            words[rng.randrange(len(words))] = "edit"
        texts.append("".join(word + rng.choice([" ", "\n", "\t "]) for word in words))
    docs_df = make_documents_df(spark, enumerate(texts))
    actual = collect_by_id(remove_repeated_passages(docs_df, min_words, anchor_words))
    for doc_id, expected_words in enumerate(
        reference_substring_dedup(texts, min_words)
    ):
        row = actual[doc_id]
        n_words = len(texts[doc_id].split())
        assert row["text"].split() == expected_words
        assert (row["n_words"], row["n_removed"]) == (
            n_words,
            n_words - len(expected_words),
        )


def test_handles_edge_case_rows(spark):
    passage = generate_prose(1, 25)
    long_text = generate_prose(2, 150_000)
    rows = [
        (None, f"no id {passage}"),
        (1, passage),
        (1, passage),
        (2, f"before\n\n{passage}  after\tit"),
        (2, generate_prose(1, 19)),
        (3, None),
        (4, " \n"),
        (5, long_text),
        (6, f"{long_text} end"),
    ]
    actual = collect_and_check_passthrough(
        remove_repeated_passages(make_documents_df(spark, rows))
    )
    assert_same_rows(
        [
            (row["doc_id"], row["text"], row["n_words"], row["n_removed"])
            for row in actual
        ],
        [
            (None, "no id", 27, 25),
            *[(1, passage, 25, 0)] * 2,
            (2, "before\n\nafter\tit", 28, 25),
            (2, generate_prose(1, 19), 19, 0),
            (3, None, 0, 0),
            (4, " \n", 0, 0),
            (5, long_text, 150_000, 0),
            (6, "end", 150_001, 150_000),
        ],
    )
    assert [row["removed_spans"] for row in actual if row["doc_id"] == 6] == [
        [{"start": 0, "stop": 150_000}]
    ]


def test_empty_table(spark):
    assert (
        collect_and_check_passthrough(
            remove_repeated_passages(make_documents_df(spark, []))
        )
        == []
    )
