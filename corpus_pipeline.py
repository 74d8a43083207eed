"""Preprocess raw documents into a shuffled, tokenized training dataset.

Each stage takes the session, the previous stage's output, and the input table directory. All stages
except the last return the ``documents`` schema.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, monotonically_increasing_id, size

from tallyhouse.llm import bpe
from tallyhouse.llm.corpus import staged, text_or_empty
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality_rules import apply_quality_rules
from tallyhouse.llm.queries import RANK_FILE, read_table
from tallyhouse.llm.simhash import drop_near_duplicates
from tallyhouse.session import build_session, new_scratch_path, ensure_min_parallelism
from tallyhouse.sources.files import Folder

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
INPUT_MARKER_FILE = "input.txt"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including all null and empty documents."""
    return (
        apply_quality_rules(ensure_min_parallelism(docs))
        .filter("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate line sequences, keeping the first, and recompute ``n_chars``. Drops no rows."""
    deduped_df = remove_repeated_lines(docs)
    with_length_df = deduped_df.withColumn(
        "n_chars", length(text_or_empty()).cast("long")
    )
    return with_length_df.select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of near duplicates or empty texts."""
    return drop_near_duplicates(ensure_min_parallelism(docs).select(*DOCUMENT_COLUMNS))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents, upweighting small sources.

    Null is treated as its own source. Oversampled rows keep their original id.
    """
    return mix_sources(docs).select(*DOCUMENT_COLUMNS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text with token ids in every row, including duplicates; null yields no tokens.

    Long texts are processed on a separate execution path, so ``position`` records the shuffled
    order in which the input was read.
    """
    indexed_df = docs.withColumn("position", monotonically_increasing_id())
    encoded_df = bpe.encode(
        ensure_min_parallelism(indexed_df), bpe.Vocabulary.load(RANK_FILE)
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select(
        "doc_id", "position", "lang", "source", n_tokens, "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("simhash_near_dedup", keep_one_per_group),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output as Parquet.

    ``output_dir`` defaults to a new directory under the shared directory. When a stage completes,
    a ``<stage>.done`` marker records its subdirectory, and a rerun resumes after the last completed
    stage. Changed documents therefore need a new ``output_dir``. Reusing one that was created from
    a different ``sf_dir`` raises ``ValueError``.
    """
    docs = read_table(spark, sf_dir)
    output = Folder(spark, output_dir or new_scratch_path(spark))
    if not output.has(INPUT_MARKER_FILE):
        output.publish_text(INPUT_MARKER_FILE, sf_dir)
    if (recorded_input_dir := output.read_text(INPUT_MARKER_FILE)) != sf_dir:
        raise ValueError(
            f"{output.uri} holds a run over {recorded_input_dir}, not over {sf_dir}."
        )
    for name, stage in STAGES:
        marker = f"{name}.done"
        if not output.has(marker):
            attempt_dir = f"{name}-{uuid.uuid4().hex[:12]}"
            staged(stage(spark, docs, sf_dir), f"{output.uri}/{attempt_dir}")
            output.publish_text(marker, attempt_dir)
        docs = spark.read.parquet(f"{output.uri}/{output.read_text(marker)}")
    return docs


def main() -> None:
    """Run or resume the pipeline from the command line, and print document and token counts."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a mix of token ids."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="where the result of each stage is kept")
    options = parser.parse_args()
    encoded_df = run(build_session(), options.data_dir, options.output_dir)
    doc_count, token_count = encoded_df.agg(count("*"), F.sum("n_tokens")).first()
    print(
        f"{doc_count} documents with {token_count or 0} tokens in {options.output_dir}"
    )


if __name__ == "__main__":
    main()
