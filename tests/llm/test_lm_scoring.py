"""Test the language model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.lm_scoring import LanguageModel
from tests.llm.support import (
    collect_and_check_passthrough,
    make_documents_df,
    generate_prose,
)
from tests.support.results import assert_same_rows, records
from tests.support.tables import make_df

NGRAM_ORDER = 3
END_TOKEN = b"\xff"
TRAINING_TEXTS = [generate_prose(seed, 60) for seed in range(30)] + [
    "The\tTHE  É",
    "",
    None,
    "twice",
    "twice",
]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def extract_byte_ngrams(text: str | None) -> list[tuple[bytes, int]]:
    padded = END_TOKEN * NGRAM_ORDER + b" ".join(words(text)) + END_TOKEN
    return [
        (padded[i - NGRAM_ORDER : i], padded[i])
        for i in range(NGRAM_ORDER, len(padded))
    ]


class ReferenceLanguageModel:
    def __init__(self, texts: list[str | None]) -> None:
        self.words = Counter(
            word for text in texts for word in [*words(text), END_TOKEN]
        )
        self.after = defaultdict(Counter)
        for context, symbol in (
            ngram for text in texts for ngram in extract_byte_ngrams(text)
        ):
            for start in range(NGRAM_ORDER + 1):
                self.after[context[start:]][symbol] += 1

    def chance(self, context: bytes, symbol: int) -> float:
        escape_probability, excluded = 1.0, set()
        for start in range(NGRAM_ORDER + 1):
            counts = {
                s: n
                for s, n in self.after[context[start:]].items()
                if s not in excluded
            }
            denominator = sum(counts.values()) + len(counts)
            if symbol in counts:
                return escape_probability * counts[symbol] / denominator
            escape_probability *= len(counts) / denominator if counts else 1
            excluded.update(counts)
        return escape_probability / (256 - len(excluded))

    def scores(self, text: str | None) -> dict:
        word_counts = [self.words[word] for word in [*words(text), END_TOKEN]]
        denominator = self.words.total() + 0.5 * (len(self.words) + 1)
        ngram_counts = Counter(extract_byte_ngrams(text))
        return {
            "n_tokens": len(word_counts),
            "n_known": sum(count > 0 for count in word_counts),
            "base_score": sum(
                math.log10((count + 0.5) / denominator) for count in word_counts
            ),
            "score": sum(
                count * math.log10(self.chance(*ngram))
                for ngram, count in ngram_counts.items()
            ),
        }


@pytest.fixture(scope="module")
def model(spark):
    return LanguageModel.train(
        make_documents_df(spark, enumerate(TRAINING_TEXTS)), NGRAM_ORDER
    )


@pytest.mark.parametrize("broadcast_tokens", [20, 100_000])
def test_matches_reference_model_including_edge_cases(spark, model, broadcast_tokens):
    unseen = generate_prose(99, 200)
    scrambled = "".join(random.Random(1).sample(unseen, len(unseen)))
    rows = [
        (1, unseen),
        (1, unseen),
        (1, scrambled),
        (None, "😀 THE\x0bend"),
        (2, None),
        (3, " "),
    ]
    rows += [(4, TRAINING_TEXTS[0]), (5, f"{unseen} " * 500)]
    actual = collect_and_check_passthrough(
        model.score(make_documents_df(spark, rows), broadcast_tokens)
    )
    assert_same_rows([(row["doc_id"], row["text"]) for row in actual], rows)
    reference_model = ReferenceLanguageModel(TRAINING_TEXTS)
    for row in actual:
        expected = reference_model.scores(row["text"])
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, rel=1e-9
        )
    bits_per_byte = {row["text"]: row["bits_per_byte"] for row in actual}
    assert (
        bits_per_byte[TRAINING_TEXTS[0]]
        < bits_per_byte[unseen]
        < bits_per_byte[scrambled]
    )


def test_probabilities_sum_to_one_for_each_context(spark, model):
    contexts = [
        int.from_bytes(b"\x01" + context) for context in (b"the", b"#th", b"###")
    ]
    edges = [(context << 8 | symbol,) for context in contexts for symbol in range(256)]
    probability_sums = Counter()
    for row in records(model.trie.with_scores(make_df(spark, edges, "token long"))):
        probability_sums[row["token"] >> 8] += 10 ** row["score"]
    assert dict(probability_sums) == pytest.approx(dict.fromkeys(contexts, 1.0))


def test_empty_tables(spark, model):
    assert (
        collect_and_check_passthrough(model.score(make_documents_df(spark, []))) == []
    )
    untrained_model = LanguageModel.train(make_documents_df(spark, []))
    (row,) = collect_and_check_passthrough(
        untrained_model.score(make_documents_df(spark, [(1, "a")]))
    )
    assert (row["n_known"], row["base_score"], row["bits_per_byte"]) == (
        0,
        0,
        pytest.approx(8),
    )
