"""Test known secret patterns against Python regexes, and randomness checks on held-out tokens.

All keys and passwords here are synthetic test data.
"""

import random
import re
from string import ascii_letters, ascii_uppercase, digits

from tallyhouse.llm.randomness import compute_fdr_thresholds
from tallyhouse.llm.secret_scan import find_secrets
from tests.llm.support import (
    collect_by_id,
    collect_and_check_passthrough,
    make_documents_df,
    generate_prose,
)
from tests.support.results import assert_same_rows
from tests.support.tables import make_df

SECRET_ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""


def known_forms(text: str) -> list[tuple]:
    spans = [
        ("assign", *m.span())
        for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def get_secret_spans(row: dict, from_known_patterns: bool) -> list[tuple]:
    return [
        tuple(secret.values())
        for secret in row["secrets"]
        if (secret["kind"] != "random") == from_known_patterns
    ]


def test_known_patterns_match_python_regexes(spark, as_if_large):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "AKIA",
        "A1" * 8,
        "ab" * 6,
    ]
    fragments += ["12345", "😀é", "token=token = abcdefg", "ſecret=abcdefgh"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    actual = collect_by_id(find_secrets(make_documents_df(spark, enumerate(texts))))
    assert [get_secret_spans(actual[doc_id], True) for doc_id in range(300)] == list(
        map(known_forms, texts)
    )


def test_detects_random_keys_but_not_long_identifiers(spark):
    rng = random.Random(2)
    alphabets = [
        ascii_letters + digits + "+/",
        ascii_uppercase + "234567",
        digits + "ABCDEF",
    ]
    keys = [
        "".join(rng.choices(rng.choice(alphabets), k=rng.randint(24, 90)))
        for _ in range(300)
    ]
    nouns = "request handler abstract factory service element builder context view manager".split()
    naming_styles = [
        lambda words: "".join(map(str.title, words)),
        "_".join,
        "/".join,
        "".join,
    ]
    identifiers = [
        rng.choice(naming_styles)(rng.sample(nouns, rng.randint(4, 7)))
        for _ in range(300)
    ]
    identifiers += ["ab12" * 10, ascii_letters + digits, "0" * 10 + "1" * 10, "-" * 40]
    texts = [f"é {token} end" for token in keys + identifiers]
    actual = collect_by_id(find_secrets(make_documents_df(spark, enumerate(texts))))
    hits = [
        get_secret_spans(actual[i], False) == [("random", 2, 2 + len(key))]
        for i, key in enumerate(keys)
    ]
    assert sum(hits) >= 0.95 * len(keys)
    assert [
        texts[i]
        for i in range(len(keys), len(texts))
        if get_secret_spans(actual[i], False)
    ] == []


def test_detects_keys_in_mixed_alphabet_tokens(spark):
    # The keys and URLs are synthetic test data.
    rng = random.Random(3)

    def generate_key(*separators: str) -> str:
        segments = (
            "".join(rng.choices(ascii_letters + digits, k=13)) for _ in range(3)
        )
        return "".join(
            segment + separator
            for segment, separator in zip(segments, (*separators, ""))
        )

    path = "service/request/handler/context/" * 3
    identifier = "abstract-factory_element-builder_" * 3
    templates = [
        ("my-app/keys/", ("", ""), ""),
        ("https://example.com/v1/", ("-", "_"), ""),
        (f"my-app/{path}", ("-", "_"), f"/{path}"),
        (identifier, ("/", "+"), f"-{identifier}"),
        ("", ("+-", "/_"), ""),
    ]
    cases = [
        (f"é {prefix}", generate_key(*separators), suffix)
        for prefix, separators, suffix in templates * 40
    ]
    preamble = f"{path}{identifier} 😀 "
    texts = [preamble + "".join(case) for case in cases]
    actual = collect_by_id(
        find_secrets(make_documents_df(spark, [*enumerate(texts), (0, texts[0])]))
    )
    hits = []
    for doc_id, (prefix, secret, _) in enumerate(cases):
        secret_start = len(preamble + prefix)
        min_start = secret_start if len(prefix) > len(path) else len(f"{preamble}é ")
        allowed_spans = [
            [("random", start, secret_start + len(secret))]
            for start in range(min_start, secret_start + 1)
        ]
        hits.append(get_secret_spans(actual[doc_id], False) in allowed_spans)
        assert all(
            span[1] >= min_start for span in get_secret_spans(actual[doc_id], False)
        )
    assert (
        min(sum(hits[i :: len(templates)]) for i in range(len(templates))) >= 0.95 * 40
    )


def test_fdr_threshold_is_largest_p_value_passing_benjamini_hochberg(spark):
    p_values = [("short", p) for p in (0.001, 0.025, 0.029, 0.5, 0.9)] + [("long", 0.2)]
    thresholds_df = compute_fdr_thresholds(
        make_df(spark, p_values, "size string, p_value double"), ["size"], 0.05
    )
    assert_same_rows(thresholds_df, [("short", 0.029)])


def test_edge_case_rows(spark):
    long_text = f"{generate_prose(1, 20)} secret: abcdef " * 5_000 + "Ab3" * 50_000
    rows = [
        (None, "token=abcdef"),
        *[(1, "x token=abcdef")] * 2,
        (1, "x"),
        (2, None),
        (3, ""),
    ]
    rows.append((4, long_text))
    actual = collect_and_check_passthrough(find_secrets(make_documents_df(spark, rows)))
    assert_same_rows([(row["doc_id"], row["text"]) for row in actual], rows)
    assert all(
        get_secret_spans(row, True) == known_forms(row["text"] or "") for row in actual
    )
    assert not any(get_secret_spans(row, False) for row in actual)


def test_empty_table(spark):
    assert (
        collect_and_check_passthrough(find_secrets(make_documents_df(spark, []))) == []
    )
