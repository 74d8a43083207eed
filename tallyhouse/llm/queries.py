"""Queries that run each corpus operator on a full table with its production settings.

Texts and token lists are reported as SHA-256 digests where two runs only need to be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from tallyhouse.llm import bpe
from tallyhouse.llm.corpus import text_or_empty, split_words
from tallyhouse.llm.embedding_dedup import find_near_duplicate_vectors
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.line_dedup import remove_repeated_lines
from tallyhouse.llm.lm_scoring import LanguageModel
from tallyhouse.llm.mixing import mix_sources
from tallyhouse.llm.quality_rules import BASE_RULES, apply_quality_rules
from tallyhouse.llm.secret_scan import KNOWN_SECRET_KINDS, find_secrets
from tallyhouse.llm.simhash import find_near_duplicate_groups
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.session import ensure_min_parallelism

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
NUM_FOLDS = 5
HELD_OUT_FOLD = 1


def read_table(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report the removed ranges."""
    deduplicated = remove_repeated_lines(read_table(spark, data_dir))
    removed_runs = _format_spans(col("removed_runs")).alias("removed_runs")
    return deduplicated.select("doc_id", "text", "n_removed_lines", removed_runs)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 20-word passages; report counts, spans and a digest of the kept words."""
    deduplicated = remove_repeated_passages(
        ensure_min_parallelism(read_table(spark, data_dir))
    )
    kept_words = array_join(split_words(text_or_empty()), " ")
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(kept_words, 256).alias("kept_sha256"),
        _format_spans(col("removed_spans")).alias("removed_spans"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all secret spans per document, plus counts and a digest for the known kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in KNOWN_SECRET_KINDS
        ),
        sha2(_format_spans(filter_by_kind(*KNOWN_SECRET_KINDS), "kind"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("secrets"), "kind").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on four of five folds, split by id, and compute every document's log probability."""
    fold = crc32(col("doc_id").cast("string")) % NUM_FOLDS
    docs = ensure_min_parallelism(read_table(spark, data_dir))
    docs = docs.select(
        "doc_id", "text", fold.eqNullSafe(HELD_OUT_FOLD).alias("held_out")
    )
    model = LanguageModel.train(docs.filter(~col("held_out")))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.Vocabulary.load(RANK_FILE, tokenizer_dir)
    token_ids = col("token_ids")
    return bpe.encode(
        ensure_min_parallelism(read_table(spark, data_dir)), vocabulary
    ).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(array_join(token_ids.cast("array<string>"), ","), 256).alias("ids_sha256"),
        sha2(bpe.decode_tokens(token_ids, vocabulary), 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a shuffled, corpus-sized mix, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, with key counts and failed rules."""
    base_rule_names = lit([rule.name for rule in BASE_RULES])
    return apply_quality_rules(
        ensure_min_parallelism(read_table(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("broken_rules", base_rule_names).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    return find_near_duplicate_groups(
        ensure_min_parallelism(read_table(spark, data_dir))
    ).select(
        "doc_id",
        lpad(lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
        "kept",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(
        ensure_min_parallelism(read_table(spark, data_dir, "pages"))
    )
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's group and its number of near duplicates with the same label."""
    grouped = find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def _format_spans(spans: Column, *label_fields: str) -> Column:
    """Format an array of spans as ``label:start:stop,...``."""
    fields = (*label_fields, "start", "stop")
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
