"""Test SimHash fingerprints and groups against brute-force reference implementations."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from tallyhouse.llm.simhash import (
    drop_near_duplicates,
    find_hamming_links,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    reference_connected_components,
    generate_prose,
)
from tests.support.results import assert_same_rows
from tests.support.tables import make_df


def plain_fingerprint(text: str) -> int:
    words = text.encode().lower().split()
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in shingle_starts]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def test_groups_match_all_pairs_reference(spark, as_if_large):
    texts = [
        f"{generate_prose(seed % 6, 400)} {generate_prose(seed, seed % 4)}"
        for seed in range(90)
    ]
    texts += [
        "one",
        "ONE\ttwo",
        "one two",
        "É é É é",
        "a b c d",
        generate_prose(99, 70_000),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if reference_hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    actual = collect_by_id(
        find_near_duplicate_groups(make_documents_df(spark, enumerate(texts)))
    )
    assert {
        doc_id: row["fingerprint"] % 2**64 for doc_id, row in actual.items()
    } == fingerprints
    assert {
        doc_id: row["component_id"] for doc_id, row in actual.items()
    } == reference_connected_components(fingerprints, near_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)


@pytest.mark.parametrize(
    ("max_distance", "segments", "bucket_size"),
    [(2, 2, 1000), (2, 2, 2), (3, 4, 3), (0, 2, 1)],
)
def test_hamming_link_components_match_all_pairs_reference(
    spark, max_distance, segments, bucket_size
):
    rng = random.Random(bucket_size)
    values = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(400):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        values.append(rng.choice(values) ^ flip_mask)
    signed_values = {value - 2**63 for value in values}
    fingerprints_df = make_df(
        spark, [(value,) for value in signed_values], "fingerprint long"
    )
    links = find_hamming_links(
        fingerprints_df, max_distance, segments, bucket_size
    ).collect()
    near_pairs = [
        pair
        for pair in combinations(signed_values, 2)
        if reference_hamming_distance(*pair) <= max_distance
    ]
    assert all(reference_hamming_distance(*link) <= max_distance for link in links)
    assert reference_connected_components(
        signed_values, links
    ) == reference_connected_components(signed_values, near_pairs)


def test_handles_edge_case_rows(spark):
    long_text = generate_prose(1, 200_000)
    rows = [
        (None, long_text),
        *[(5, long_text)] * 2,
        (5, "own"),
        (2, None),
        (1, " "),
        (None, "x"),
    ]
    docs_df = make_documents_df(spark, rows)
    actual = collect_and_check_passthrough(find_near_duplicate_groups(docs_df))
    assert_same_rows(
        [(row["doc_id"], row["component_id"], row["kept"]) for row in actual],
        [
            (None, 5, False),
            *[(5, 5, True)] * 3,
            (2, 1, False),
            (1, 1, True),
            (None, None, True),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        [
            (row["doc_id"], row["text"])
            for row in collect_and_check_passthrough(deduplicated_df)
        ],
        [(5, long_text), (5, "own"), (1, " "), (None, "x")],
    )


def test_empty_table(spark):
    assert (
        collect_and_check_passthrough(
            find_near_duplicate_groups(make_documents_df(spark, []))
        )
        == []
    )


def test_drop_near_duplicates_shuffles_text_once(spark, as_if_large):
    docs_df = spark.range(4).selectExpr("id AS doc_id", "string(id % 2) AS text")
    query_execution = drop_near_duplicates(docs_df)._jdf.queryExecution()
    plan_nodes = spark._jvm.PythonSQLUtils.explainString(
        query_execution, "formatted"
    ).split("\n\n")
    shuffles = [node for node in plan_nodes if ") Exchange" in node.partition("\n")[0]]
    assert sum("text#" in node or "valueSet#" in node for node in shuffles) == 1
