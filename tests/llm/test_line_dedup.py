"""Test the suffix array against a Python sort, and line deduplication against brute force."""

import random
from os.path import commonprefix

import pytest
from pyspark.sql.functions import lit

from tallyhouse.llm.corpus import staged
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.suffix_array import rank_suffixes, build_suffix_array
from tests.llm.support import (
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
)
from tests.support.results import assert_same_rows
from tests.support.tables import make_df

BOILERPLATE_NOTICE = "This notice is long enough to count as a run."


def brute_force_line_dedup(
    texts: list[str], min_lines: int, min_chars: int
) -> list[str]:
    seen_runs, results = set(), []
    for text in texts:
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        bounds, removed_indices = [*nonblank_indices, len(lines)], set()
        for start in range(len(nonblank_indices)):
            for stop in range(start + min_lines, len(nonblank_indices) + 1):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:stop])
                if run in seen_runs and sum(map(len, run)) >= min_chars:
                    removed_indices.update(range(bounds[start], bounds[stop]))
                seen_runs.add(run)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed_indices)
        )
    return results


def test_suffix_array_is_sorted_and_has_exact_lcp_values(spark):
    rng = random.Random(1)
    sequences = [rng.choices([1, 2], k=rng.randint(1, 14)) for _ in range(12)] + [
        [1] * 16,
        [3],
    ]
    rows, suffix_positions = [], {}
    for sequence in sequences:
        start = len(rows)
        for offset, symbol in enumerate(sequence):
            suffix_positions.setdefault(tuple(sequence[offset:]), len(rows))
            rows.append((len(rows), start, start + len(sequence), symbol))
    symbols_df = make_df(spark, rows, "at long, first long, end long, symbol long")
    suffix_array_df = build_suffix_array(rank_suffixes(symbols_df, staged), staged)
    sorted_suffixes = sorted(suffix_positions)
    expected = [
        (rank, suffix_positions[suffix], len(commonprefix([previous, suffix])))
        for rank, (previous, suffix) in enumerate(
            zip([(), *sorted_suffixes], sorted_suffixes), start=1
        )
    ]
    assert_same_rows(suffix_array_df.select("slot", "at", "lcp"), expected)


@pytest.mark.parametrize(("min_lines", "min_chars"), [(1, 12), (2, 7), (3, 1)])
def test_matches_brute_force(spark, as_if_large, min_lines, min_chars):
    rng = random.Random(min_lines)
    line_pool = ["a", "bb", " bb\r", "cccc", "äöüäöü", "", "  ", "a much longer line"]
    texts = [
        "\n".join(
            rng.choice([*line_pool, f"own {rng.random()}"])
            for _ in range(rng.randint(0, 10))
        )
        for _ in range(80)
    ]
    texts += texts[:5]
    actual = collect_by_id(
        remove_repeated_lines(
            make_documents_df(spark, enumerate(texts)), min_lines, min_chars
        )
    )
    expected = brute_force_line_dedup(texts, min_lines, min_chars)
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == expected
    assert expected != texts


def test_keeps_only_first_occurrence_of_short_line(spark):
    notice = "All rights reserved."
    texts = [f"own {i}\n{notice}" for i in range(60)] + ["x\none", "two\nx"]
    expected = [texts[0], *(f"own {i}" for i in range(1, 60)), "x\none", "two"]
    actual = collect_by_id(
        remove_repeated_lines(make_documents_df(spark, enumerate(texts)))
    )
    assert [actual[doc_id]["text"] for doc_id in range(len(texts))] == expected


@pytest.mark.parametrize(
    ("limits", "after_thanks"),
    [({}, ("own", 3)), ({"min_chars": 30}, ("own\nThanks.", 2))],
)
def test_edge_case_rows(spark, limits, after_thanks):
    long_text = "\n".join(f"line {i} of a very long text" for i in range(50_000))
    rows = [
        (None, f"{BOILERPLATE_NOTICE}\nno id"),
        (1, f"Thanks.\n{BOILERPLATE_NOTICE}"),
        (1, f"Thanks.\n{BOILERPLATE_NOTICE}"),
        (2, f"own\n{BOILERPLATE_NOTICE}\n\nThanks."),
        (2, BOILERPLATE_NOTICE),
        (3, None),
        (4, ""),
        (5, f"{long_text}\n{BOILERPLATE_NOTICE}"),
    ]
    docs_df = make_documents_df(spark, rows).withColumn(
        "N_REMOVED_LINES", lit("replaced")
    )
    actual = collect_and_check_passthrough(remove_repeated_lines(docs_df, **limits))
    assert_same_rows(
        [(row["doc_id"], row["text"], row["n_removed_lines"]) for row in actual],
        [
            (None, "no id", 1),
            *[(1, f"Thanks.\n{BOILERPLATE_NOTICE}", 0)] * 2,
            (2, *after_thanks),
            (2, "", 1),
            (3, None, 0),
            (4, "", 0),
            (5, long_text, 1),
        ],
    )


def test_empty_table(spark):
    assert (
        collect_and_check_passthrough(
            remove_repeated_lines(make_documents_df(spark, []))
        )
        == []
    )
