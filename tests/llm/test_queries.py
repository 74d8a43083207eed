"""Test the queries on the sample tables against SQL or Python reference implementations."""

import html
import re

import pytest

from tallyhouse.llm import definitions, queries
from tests.llm.test_line_dedup import brute_force_line_dedup
from tests.llm.test_secret_scan import known_forms
from tests.llm.test_simhash import plain_fingerprint
from tests.support.results import assert_same_rows, records, run_sql
from tests.support.tables import read_table


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, definitions.WORDS_AFTER_PASSAGE_DEDUP_SQL),
        (queries.secret_scan, definitions.KNOWN_SECRET_COUNTS_SQL),
        (queries.language_model_scores, definitions.WORD_FREQUENCY_SCORES_SQL),
        (queries.bpe_round_trip, definitions.DECODED_DIGESTS_SQL),
        (queries.quality_verdicts, definitions.BASE_QUALITY_COUNTS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    expected = run_sql(sql, sample_dir)
    actual = query(spark, sample_dir).select(expected.column_names).toArrow()
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def texts(sample_dir):
    return dict(
        sorted(
            (row["doc_id"], row["text"]) for row in read_table(sample_dir, "documents")
        )
    )


def test_line_dedup_matches_brute_force(spark, sample_dir, texts):
    expected = zip(
        texts, brute_force_line_dedup(list(texts.values()), min_lines=1, min_chars=1)
    )
    assert_same_rows(
        queries.line_dedup(spark, sample_dir).select("doc_id", "text"), expected
    )


def test_secret_spans_include_all_known_pattern_matches(spark, sample_dir, texts):
    for row in records(queries.secret_scan(spark, sample_dir)):
        actual_spans = re.findall(r"(?:assign|access|hex):\d+:\d+", row["spans"])
        assert actual_spans == [
            "{}:{}:{}".format(*span) for span in known_forms(texts[row["doc_id"]])
        ]


def test_fingerprints_are_hex_encoded(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{plain_fingerprint(text):016x}") for doc_id, text in texts.items()
    ]
    actual_df = queries.simhash_groups(spark, sample_dir)
    assert_same_rows(actual_df.select("doc_id", "fingerprint"), expected)


def test_page_texts_match_article_element_blocks(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        article_html = page_html.partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<[^>]*>", " ", block) for block in re.split("<p>", article_html)
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(x).split()) for x in blocks))
        )

    expected = [
        (row["page_id"], extract_article_text(row["html"]))
        for row in read_table(sample_dir, "pages")
    ]
    assert_same_rows(
        queries.page_texts(spark, sample_dir).select("page_id", "text"), expected
    )
