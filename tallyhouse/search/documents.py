"""Ranked search over a text corpus with BM25 (Robertson and Zaragoza, 2009)."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    avg,
    col,
    count_if,
    desc,
    inline,
    lit,
    log1p,
    size,
    struct,
    try_divide,
    when,
)

from tallyhouse.functions.text import tokenize_query, tokens
from tallyhouse.operators.ordered import top_n_per_group
from tallyhouse.session import materialize, ensure_min_parallelism
from tallyhouse.sources.shop import Shop

# k1 controls term frequency saturation; b controls document length normalization.
BM25_K1 = 1.2
BM25_B = 0.75

SAVED_QUERIES = ("license", "rights reserved", "tion thre")


def _compute_term_frequencies(documents_df: DataFrame, terms: list[str]) -> DataFrame:
    """Return each document's token count (``length``) and frequency of each term (``counts``)."""
    matched_tokens = F.filter("tokens", lambda token: token.isin(terms))
    term_freqs = [size("hits") - size(array_remove("hits", term)) for term in terms]
    return (
        ensure_min_parallelism(documents_df)
        .select("doc_id", tokens("text").alias("tokens"))
        .select("doc_id", size("tokens").alias("length"), matched_tokens.alias("hits"))
        .select("doc_id", "length", array(*term_freqs).alias("counts"))
    )


def _bm25_term_score(term_index: int) -> Column:
    """Return a term's BM25 score for a document, or null if the document does not contain it."""
    term_freq = col("counts")[term_index]
    doc_freq = col("corpus.holders")[term_index]
    idf = log1p((col("corpus.documents") - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = 1 - BM25_B + BM25_B * try_divide("length", "corpus.mean_length")
    return when(
        term_freq > 0,
        idf * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm),
    )


def rank_documents(
    documents_df: DataFrame, queries: Sequence[str], count: int
) -> DataFrame:
    """Return the top ``count`` documents per query, among those containing all of its terms.

    The corpus is scanned once for all queries. Only document lengths and term frequencies are
    passed downstream.
    """
    terms_by_query = {query: tokenize_query(query) for query in queries}
    if not terms_by_query or not all(terms_by_query.values()):
        raise ValueError("Give at least one query, and at least one word in each.")
    terms = sorted(
        {term for query_terms in terms_by_query.values() for term in query_terms}
    )
    term_freqs_df = materialize(_compute_term_frequencies(documents_df, terms))
    doc_freqs = [
        count_if(col("counts")[term_index] > 0) for term_index in range(len(terms))
    ]
    corpus_stats = struct(
        F.count("*").alias("documents"),
        avg("length").alias("mean_length"),
        array(*doc_freqs).alias("holders"),
    )
    scores = [
        struct(
            lit(query).alias("query_text"),
            sum(_bm25_term_score(terms.index(term)) for term in query_terms).alias(
                "score"
            ),
        )
        for query, query_terms in terms_by_query.items()
    ]
    matches_df = (
        term_freqs_df.filter(array_max("counts") > 0)
        .withColumn("corpus", term_freqs_df.select(corpus_stats).scalar())
        .select("doc_id", inline(array(*scores)))
        .filter(col("score").isNotNull())
    )
    top_matches_df = top_n_per_group(
        matches_df, "query_text", [desc("score"), "doc_id"], count
    )
    return top_matches_df.select("query_text", "doc_id", "place", "score")


def document_search_ranked(
    spark: SparkSession,
    data_dir: str,
    queries: Sequence[str] = SAVED_QUERIES,
    count: int = 10,
) -> DataFrame:
    """Return the top matches for each query from the ``documents`` table."""
    return rank_documents(Shop(spark, data_dir).read("documents"), queries, count)
