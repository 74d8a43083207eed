"""Test the pipeline end to end on a small corpus with one test case for each stage."""

import pytest

import corpus_pipeline
from tallyhouse.llm import bpe
from tallyhouse.llm.corpus import staged
from tallyhouse.llm.queries import RANK_FILE
from tests.llm.support import generate_prose, with_conflicting_columns
from tests.support.results import assert_same_rows, records
from tests.support.tables import make_df

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = "All of this text is offered under one and the same licence."


@pytest.fixture(scope="module")
def results(spark):
    """The output rows of each stage, keyed by stage name."""
    texts = [
        (doc_id, f"{generate_prose(doc_id, 80)}\n{FOOTER}") for doc_id in range(40)
    ]
    texts += [
        (50, "spam " * 80),
        (51, None),
        (52, ""),
        (53, generate_prose(1, 80).replace("the ", "The  ")),
    ]
    texts += [(None, generate_prose(60, 80)), *[(61, generate_prose(61, 20_000))] * 2]
    sources = ["web", "web", "books", None]
    rows = [(*row, None, sources[i % 4], None) for i, row in enumerate(texts)]
    docs_df = with_conflicting_columns(make_df(spark, rows, COLUMNS))
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = staged(stage(spark, docs_df, "unused"))
        stage_outputs[name] = records(docs_df)
        docs_df = with_conflicting_columns(docs_df)
    return stage_outputs


def ids(rows: list[dict]) -> list[tuple]:
    return [(row["doc_id"],) for row in rows]


def test_intermediate_stages_return_document_columns(results):
    *intermediate_outputs, _ = results.values()
    assert all(
        tuple(rows[0]) == corpus_pipeline.DOCUMENT_COLUMNS
        for rows in intermediate_outputs
    )


def test_removes_only_low_quality_and_near_duplicate_documents(results):
    clean_ids = [(doc_id,) for doc_id in (*range(40), None, 61)]
    assert_same_rows(ids(results["quality_rules"]), [*clean_ids, (53,), (61,)])
    assert_same_rows(ids(results["line_dedup"]), ids(results["quality_rules"]))
    assert_same_rows(ids(results["simhash_near_dedup"]), clean_ids)


def test_keeps_only_first_occurrence_of_footer(results):
    assert [
        row["doc_id"] for row in results["line_dedup"] if FOOTER in row["text"]
    ] == [0]
    assert all(row["n_chars"] == len(row["text"]) for row in results["line_dedup"])


def test_keeps_only_first_occurrence_of_short_notice(spark):
    notice = "All rights reserved."
    rows = [
        (doc_id, f"own {doc_id}\n{notice}", None, "web", None) for doc_id in range(60)
    ]
    deduplicated_df = corpus_pipeline.cut_repeated_lines(
        spark, make_df(spark, rows, COLUMNS), "unused"
    )
    assert [
        row["doc_id"] for row in records(deduplicated_df) if notice in row["text"]
    ] == [0]


def test_tokens_decode_to_mix_of_deduplicated_texts(results):
    tokens = bpe.Vocabulary.load(RANK_FILE).tokens
    mixed = [(row["doc_id"], row["text"]) for row in results["source_mixing"]]
    decoded = [
        (
            row["doc_id"],
            b"".join(tokens[token_id] for token_id in row["token_ids"]).decode(),
        )
        for row in results["bpe_encoding"]
    ]
    assert_same_rows(decoded, mixed)
    assert len(mixed) > len(set(mixed))
    assert set(mixed) < {
        (row["doc_id"], row["text"]) for row in results["simhash_near_dedup"]
    }


def test_empty_corpus(spark, tmp_path):
    make_df(spark, [], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    stage_input_ids = []

    def increment_doc_id(spark, docs_df, sf_dir):
        stage_input_ids.append(docs_df.first().doc_id)
        result_df = docs_df.withColumn("doc_id", docs_df.doc_id + 1)
        return (
            result_df.filter("raise_error('stopped') IS NULL")
            if stage_input_ids == [0, 1]
            else result_df
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", increment_doc_id), ("second", increment_doc_id)],
    )
    data_dir, other_dir, output_dir = (
        str(tmp_path / name) for name in ("in", "other", "out")
    )
    for input_dir in (data_dir, other_dir):
        make_df(spark, [(0,)], "doc_id long").write.parquet(
            f"{input_dir}/documents.parquet"
        )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    assert_same_rows(corpus_pipeline.run(spark, data_dir, output_dir), [(2,)])
    assert stage_input_ids == [0, 1, 1]
    with pytest.raises(ValueError, match="holds a run over"):
        corpus_pipeline.run(spark, other_dir, output_dir)
