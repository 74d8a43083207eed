"""Score documents with a byte-level language model and a word unigram baseline."""

import math
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, log10

from tallyhouse.llm.corpus import (
    join_results,
    document_key,
    scratch_stages,
    staged,
    configure_session,
)
from tallyhouse.llm.ppm import ContextTrie, edge_tokenizer
from tallyhouse.llm.token_sums import (
    MAX_BROADCAST_TOKENS,
    Tokenizer,
    get_frequent_tokens,
    sum_by_document,
    count_tokens,
)

PSEUDO_COUNT = 0.5


def _tokenize_with_end_marker(texts: pa.Array) -> pa.ListArray:
    """Split each text into ASCII-lowercased words and append an empty string as the end marker."""
    terminated = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))


WORD_TOKENIZER = Tokenizer(_tokenize_with_end_marker, "string")


@dataclass(frozen=True)
class LanguageModel:
    """A context trie and the word counts of one training corpus, stored in the shared directory."""

    trie: ContextTrie
    word_counts: DataFrame
    train_tokens: int
    vocabulary_size: int

    @classmethod
    def train(cls, docs: DataFrame, order: int = 4) -> "LanguageModel":
        """Train on the full ``text`` column, using contexts of up to ``order`` bytes.

        Null text is treated as empty, and duplicate rows are each counted. An empty input yields a
        uniform distribution over bytes.
        """
        configure_session(docs.sparkSession)
        trie = ContextTrie.train(docs, order)
        word_counts = staged(count_tokens(docs, WORD_TOKENIZER))
        total_tokens, vocabulary_size = word_counts.agg(
            F.sum("count"), F.count("*")
        ).first()
        return cls(trie, word_counts, total_tokens or 0, vocabulary_size)

    def score(
        self, docs: DataFrame, broadcast_tokens: int = MAX_BROADCAST_TOKENS
    ) -> DataFrame:
        """Add likelihood scores for each full ``text``, as lowercased words plus an end marker.

        * ``score``: the log10 probability under the PPM model; ``bits_per_byte``: its code length.
        * ``base_score``: the log10 probability under a unigram model, smoothed by adding 0.5 to the
          count of each known word and of a single out-of-vocabulary entry.
        * ``n_tokens``: the number of words plus the end marker; ``n_known``: those seen in training.

        Null text is scored as empty, and identical texts get the same scores regardless of id.
        Other columns pass through unless they share a name with an added column.
        ``broadcast_tokens`` limits how much of each table is broadcast; it does not affect results.
        """
        configure_session(docs.sparkSession)
        with scratch_stages(docs.sparkSession) as stage:
            top_words = get_frequent_tokens(self.word_counts, broadcast_tokens)
            word_scores = sum_by_document(
                docs, WORD_TOKENIZER, top_words, self._with_word_scores, stage
            )
            top_edges = get_frequent_tokens(
                self.trie.longest_counts(), broadcast_tokens
            )
            byte_scores = sum_by_document(
                docs,
                edge_tokenizer(self.trie.order),
                top_edges,
                self.trie.with_scores,
                stage,
            )
            scores = staged(
                word_scores.join(
                    byte_scores.withColumnRenamed("n_tokens", "n_bytes"), "doc"
                )
            )

        def build_score_columns(result: Column) -> dict[str, Column]:
            return {
                "n_tokens": result["n_tokens"],
                "n_known": result["n_known"].cast("long"),
                "base_score": result["base_score"],
                "score": result["score"],
                "bits_per_byte": -result["score"] * math.log2(10) / result["n_bytes"],
            }

        return join_results(docs, document_key(), scores, build_score_columns)

    def _with_word_scores(self, tokens: DataFrame) -> DataFrame:
        count = coalesce("count", lit(0))
        smoothed_total = self.train_tokens + PSEUDO_COUNT * (self.vocabulary_size + 1)
        return tokens.join(self.word_counts, "token", "left").select(
            "token",
            (count > 0).cast("double").alias("n_known"),
            log10((count + PSEUDO_COUNT) / smoothed_total).alias("base_score"),
        )
