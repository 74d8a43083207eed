"""Test quality counts against a Python reference, rule violations, and accuracy on labelled data."""

import random
from collections import Counter

from pyspark.sql.functions import lit

from tallyhouse.llm.quality_rules import RULES, Rule, apply_quality_rules
from tallyhouse.llm.queries import quality_verdicts, read_table
from tests.llm.support import (
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    generate_prose,
)
from tests.support.results import assert_same_rows, get_final_plan, records
from tests.support.tables import make_df


def reference_quality_counts(text: str) -> dict:
    words = [word.decode() for word in text.encode().split()]
    lines = [line for line in text.split("\n") if line.encode().split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + k
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(map(text.count, "#*$%&|<>")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    fragments = ["a ", "a ", "b ", "b\n", "😀# ", "<>", "\xa0", " \n", "\x0b"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 90))) for _ in range(300)]
    for doc_id, row in collect_by_id(
        apply_quality_rules(make_documents_df(spark, enumerate(texts)))
    ).items():
        expected = reference_quality_counts(texts[doc_id])
        assert {name: row[name] for name in expected} == expected


def test_each_rule_rejects_violating_text(spark):
    # Deliberately corrupted versions of one synthetic text.
    words = generate_prose(1, 120).split()
    sentences = [" ".join(words[start : start + 6]) for start in range(0, 120, 6)]
    violating_texts = {
        "too_short": "the end",
        "repeated_phrases": " ".join(words + words[:20]),
        "word_length": " ".join(word if len(word) < 5 else word * 9 for word in words),
        "symbols": " ".join(word if len(word) < 5 else f"{word}##" for word in words),
        "wordless": " ".join(f"{word} {i}" for i, word in enumerate(words)),
        "shouting": " ".join(words).upper(),
        "stop_words": " ".join(word for word in words if len(word) > 4),
        "repeated_lines": "\nSubscribe-to-our-newsletter\n".join(sentences),
        "bullet_lines": "\n".join(f"- {sentence}" for sentence in sentences),
        "unfinished_lines": "\n".join(f"{sentence}..." for sentence in sentences),
    }
    assert set(violating_texts) == {rule.name for rule in RULES}
    docs_df = make_df(
        spark,
        [*violating_texts.items(), ("", " ".join(words))],
        "expected string, text string",
    )
    for row in records(apply_quality_rules(docs_df)):
        assert (row["broken_rules"], row["kept"]) == (
            row["expected"].split(),
            not row["expected"],
        )


def test_thresholds_are_inclusive_and_null_metrics_pass(spark):
    docs_df = make_df(
        spark,
        [("p q", "fi"), ("p q", "en"), ("p q r", None)],
        "text string, lang string",
    )
    rules = [Rule("long", "n_words", most=2), Rule("plain", "n_stop_words", least=1)]
    actual = [
        row["broken_rules"] for row in records(apply_quality_rules(docs_df, rules))
    ]
    assert actual == [[], ["plain"], ["long", "plain"]]


def test_filter_plan_tokenizes_once_without_shuffle_or_python_udf(spark, sample_dir):
    plan = get_final_plan(
        apply_quality_rules(read_table(spark, sample_dir))
        .filter("kept")
        .select("doc_id")
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_predictions_match_labels(spark, larger_sample_dir):
    labels_df = read_table(spark, larger_sample_dir, "labels")
    rows = records(quality_verdicts(spark, larger_sample_dir).join(labels_df, "doc_id"))
    evaluated_rows = [row for row in rows if not row["base_failed"]]
    assert sum(row["kept"] == row["quality"] for row in evaluated_rows) >= 0.95 * len(
        evaluated_rows
    )


def test_edge_case_rows_and_empty_table(spark):
    rows = [
        (None, None),
        (1, ""),
        *[(2, generate_prose(1, 100_000))] * 2,
        (3, "spam " * 100_000),
    ]
    actual = collect_and_check_passthrough(
        apply_quality_rules(
            make_documents_df(spark, rows).withColumn("kept", lit("replaced"))
        )
    )
    assert_same_rows(
        [
            (row["doc_id"], row["n_words"], row["n_repeat_words"], row["kept"])
            for row in actual
        ],
        [(None, 0, 0, False), (1, 0, 0, False), (3, 100_000, 100_000, False)]
        + [(2, 100_000, 0, True)] * 2,
    )
    assert (
        collect_and_check_passthrough(apply_quality_rules(make_documents_df(spark, [])))
        == []
    )
