"""Evaluate threshold-based document quality rules in a single projection of built-in functions.

The rules follow those of Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    get,
    length,
    lit,
    lower,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    WORD_PATTERN,
    let,
    text_or_empty,
    total,
    expand_struct,
    split_words,
)

REPEAT_WINDOW = 5
SYMBOL_PATTERN = r"[#*$%&|<>]"

# The most common function words of each language.
STOP_WORDS = {
    "en": "a an and are as at be but by for from had has have he her his i in is it not of on or "
    "she that the their they this to was we were which will with you",
    "de": "als am an auch auf aus bei das dass dem den der des die ein eine er es für hat ich im "
    "in ist mit nach nicht sich sie sind und von war wie wir zu",
    "es": "a al como con de del el en es la las lo los más me no o para pero por que se si su sus "
    "un una y ya",
    "fr": "à au avec ce dans de des du elle en est et il je la le les ne nous on ou par pas plus "
    "pour que qui se son sur un une vous",
}


@dataclass(frozen=True)
class Rule:
    """Inclusive bounds on the metric ``measure``, or on its ratio to the metric ``per``.

    Ratios are noisy for short texts, so a rule applies only to documents with at least
    ``from_words`` words. It is skipped when its metric is null.
    """

    name: str
    measure: str
    per: str | None = None
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def is_broken(self, stats: Column) -> Column:
        """Return whether a document's ``stats`` struct violates this rule."""
        value = stats[self.measure]
        if self.per:
            value = try_divide(value, stats[self.per])
        out_of_bounds = (value < lit(self.least)) | (value > lit(self.most))
        return coalesce(out_of_bounds, lit(False)) & (
            stats["n_words"] >= self.from_words
        )


BASE_RULES = (
    Rule("too_short", "n_words", least=10),
    Rule("repeated_phrases", "n_repeat_words", per="n_words", most=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=2, most=12, from_words=20),
    Rule("symbols", "n_symbols", per="word_chars", most=0.05),
    Rule("wordless", "n_letter_words", per="n_words", least=0.6, from_words=20),
    Rule("shouting", "n_capital_words", per="n_words", most=0.5),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.03, from_words=50),
    Rule("repeated_lines", "dup_line_chars", per="line_chars", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9, from_words=50),
    Rule(
        "unfinished_lines", "n_ellipsis_lines", per="n_lines", most=0.5, from_words=50
    ),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add text statistics, the names of violated rules (``broken_rules``) and a ``kept`` flag.

    * Words: ``n_words``, ``word_chars``, ``n_letter_words``, ``n_capital_words``, ``n_symbols``,
      and ``n_repeat_words``, the words covered by a 5-gram that occurs more than once in the text.
    * ``n_stop_words``, counted across all languages in ``stop_words``. Null if the document has a
      ``lang`` with no stop word list.
    * Lines containing a word: ``n_lines``, ``line_chars``, ``n_bullet_lines``, ``n_ellipsis_lines``,
      plus ``n_dup_lines`` and ``dup_line_chars`` for duplicates of an earlier line.

    Rows are evaluated independently, without a shuffle, so ids and duplicate rows have no effect.
    Null text has no words and fails as too short. Other columns pass through unless they share a
    name with an added column.
    """
    lang = col("lang") if "lang" in docs.columns else lit(None).cast("string")
    has_stop_words = lang.isNull() | lang.isin(list(stop_words))
    all_stop_words = sorted(
        {word for words in stop_words.values() for word in words.split()}
    )

    def evaluate_rules(stats: Column) -> Column:
        rule_names = array(*(when(rule.is_broken(stats), rule.name) for rule in rules))
        violations = array_compact(rule_names.cast("array<string>"))
        return stats.withField("broken_rules", violations).withField(
            "kept", size(violations) == 0
        )

    result = let(
        _compute_text_stats(text_or_empty(), has_stop_words, all_stop_words),
        evaluate_rules,
    )
    # Unpack with explode so the struct is evaluated only once, even if the caller filters on it.
    return expand_struct(docs, explode(array(result)))


def _compute_text_stats(
    text: Column, has_stop_words: Column, stop_words: list[str]
) -> Column:
    def build_stats(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        distinct_lines = array_distinct(lines)

        def count_matches(values: Column, pattern: str) -> Column:
            return size(F.filter(values, lambda value: value.rlike(pattern)))

        matched_stop_words = F.filter(words, lambda word: lower(word).isin(stop_words))
        stats = {
            "n_words": size(words),
            "word_chars": total(words, length),
            "n_symbols": length(text)
            - length(regexp_replace(text, SYMBOL_PATTERN + "+", "")),
            "n_letter_words": count_matches(words, r"\p{L}"),
            "n_capital_words": count_matches(words, r"^\p{Lu}{2}"),
            "n_stop_words": when(has_stop_words, size(matched_stop_words)),
            "n_repeat_words": _count_words_in_repeats(words),
            "n_lines": size(lines),
            "line_chars": total(lines, length),
            "n_dup_lines": size(lines) - size(distinct_lines),
            "dup_line_chars": total(lines, length) - total(distinct_lines, length),
            "n_bullet_lines": count_matches(lines, r"^\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": count_matches(lines, r"(\.\.\.|…)\s*$"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        struct(split_words(text).alias("words"), lines.alias("lines")), build_stats
    )


def _count_words_in_repeats(words: Column) -> Column:
    """Count words covered by repeated n-grams, sorting hashes to find duplicates in O(n log n)."""

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

        return total(transform(starts, count_non_overlapping), lambda count: count)

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_hash, next_hash = (
                get(sorted_ngrams, index + offset)["window"] for offset in (-1, 1)
            )
            return ngram["window"].eqNullSafe(prev_hash) | ngram["window"].eqNullSafe(
                next_hash
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_repeated_words(hashes: Column) -> Column:
        indexed_ngrams = transform(
            hashes,
            lambda digest, start: struct(digest.alias("window"), start.alias("start")),
        )
        all_distinct = size(array_distinct(hashes)) == size(hashes)
        duplicate_starts = let(sort_array(indexed_ngrams), find_duplicate_starts)
        return when(all_distinct, 0).otherwise(
            let(duplicate_starts, count_covered_words)
        )

    def hash_ngram(word: Column, start: Column) -> Column:
        return xxhash64(
            word, *(get(words, start + offset) for offset in range(1, REPEAT_WINDOW))
        )

    # Trailing n-grams are each truncated to a different length, so they are never duplicates.
    return let(transform(words, hash_ngram), count_repeated_words)
