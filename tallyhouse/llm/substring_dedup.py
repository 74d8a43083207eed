"""Removing repeated passages by seed and extend.

Winnowing (Schleimer, Wilkerson and Aiken, 2003) gives every window of words one anchor: the short
phrase inside it with the least hash. Equal windows have equal anchors, so joining on anchors misses
no repeat, while only about one position in seven is shuffled. A seed is one occurrence of an
anchor, and its context is the stretch covered by the windows that chose it.

Seeds are never compared pair by pair. Each is extended against the first seed of its anchor as far
as its context goes, and the matches of neighbouring seeds join up into maximal repeats.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    equal_null,
    explode,
    inline,
    reverse,
    sequence,
    size,
    split,
    struct,
    xxhash64,
    zip_with,
)
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.corpus import (
    KEY_TYPE,
    Stage,
    attach,
    covered,
    document_key,
    merged_spans,
    scratch_stages,
    staged,
    text_or_empty,
    tune,
    with_fields,
)
from tallyhouse.operators.joins import lookup, stack

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
WINDOWS_AT_ONCE = 1 << 16

SEED = pa.struct(
    {
        "anchor": pa.int64(),
        "context": pa.int64(),
        "start": pa.int32(),
        "stop": pa.int32(),
    }
)
SEEDS_TYPE = "array<struct<anchor: long, context: long, start: int, stop: int>>"
CONTEXT = pa.schema(
    {
        "anchor": pa.int64(),
        "start": pa.int32(),
        "at": pa.int32(),
        "stop": pa.int32(),
        "words": pa.string(),
    }
)
CONTEXT_COLUMNS = (
    f"doc {KEY_TYPE}, anchor long, start int, at int, stop int, words string"
)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = 20, anchor_words: int = 8
) -> DataFrame:
    """Cut from ``text`` each word inside a window of ``min_words`` that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same one. Windows are judged
    on the input. Words compare exactly, whatever white space lies between them; what is kept keeps
    its layout. ``anchor_words`` changes only the cost: longer anchors are denser but more
    selective.

    Adds ``removed_spans`` (word numbers from 0, ``stop`` exclusive), ``n_removed`` and the input's
    ``n_words``. A null text has no words and stays null. Rows equal in id and text are one document
    and get the same result; null ids come last. Other columns pass through unless they have one of
    the added names.
    """
    if not 1 <= anchor_words <= min_words:
        raise ValueError("anchor_words must lie between 1 and min_words.")
    tune(docs.sparkSession)
    winnower = _Winnower(min_words, anchor_words)
    texts = docs.select(
        document_key().alias("doc"), text_or_empty().cast("binary").alias("text")
    )
    with scratch_stages(docs.sparkSession) as stage:
        seeds = _shared_seeds(texts, winnower, stage)
        firsts = stage(_earliest(seeds, "context"))
        contexts = stage(_contested_contexts(firsts, texts, winnower))
        extended = stage(_extended(contexts))
        matches = [
            _later(seeds, firsts, "context"),
            _long_matches(extended, min_words),
            _unmatched_repeats(extended, min_words, stage),
        ]
        repeats = staged(merged_spans(stack(matches)))

    def listed(found: Column) -> dict[str, Column]:
        spans = coalesce(found["spans"], array())
        return {"removed_spans": spans, "n_removed": covered(spans)}

    cut = arrow_udf(_cut_texts, "text string, n_words long")
    marked = attach(docs, document_key(), repeats, listed)
    return with_fields(marked, cut(col("text").cast("binary"), "removed_spans"))


@dataclass(frozen=True)
class _Winnower:
    min_words: int
    anchor_words: int

    def seeds(self, words: list[bytes]) -> dict[str, np.ndarray]:
        """Each seed's ``anchor`` and position ``at``, and its context's digest and extent."""
        windows = len(words) - self.min_words + 1
        if windows < 1:
            return dict.fromkeys([*SEED.names, "at"], np.empty(0, np.int64))
        hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        phrases = np.zeros(len(words) - self.anchor_words + 1, np.uint64)
        for offset in range(self.anchor_words):
            phrases = (
                phrases + hashes[offset : offset + len(phrases)]
            ) * HASH_MULTIPLIER
        inside = sliding_window_view(phrases, self.min_words - self.anchor_words + 1)
        blocks = (
            inside[low : low + WINDOWS_AT_ONCE]
            for low in range(0, windows, WINDOWS_AT_ONCE)
        )
        chosen = np.concatenate([block.argmin(axis=1) for block in blocks]) + np.arange(
            windows
        )
        at, start, choosers = np.unique(chosen, return_index=True, return_counts=True)
        stop = start + choosers + self.min_words - 1
        digests = [
            xxh3_64_intdigest(hashes[a:b])
            for a, b in zip(start.tolist(), stop.tolist())
        ]
        return {
            "anchor": phrases[at].view(np.int64),
            "context": np.array(digests, np.uint64).view(np.int64),
            "start": start,
            "stop": stop,
            "at": at,
        }

    def seed_lists(self, texts: pa.Array) -> pa.Array:
        """The seeds of each text, without their words."""
        found = [self.seeds(text.split()) for text in texts.to_pylist()]
        fields = [
            pa.array(np.concatenate([seeds[field.name] for seeds in found]), field.type)
            for field in SEED
        ]
        offsets = np.cumsum([0, *(len(seeds["at"]) for seeds in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays(fields, SEED.names)
        )

    def contexts(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row, with the words, for each context that begins at one of a text's ``starts``."""
        for batch in batches:
            owners, rows = [], []
            for owner, (text, starts) in enumerate(zip(batch["text"], batch["starts"])):
                words = text.as_py().split()
                seeds = self.seeds(words)
                wanted = np.searchsorted(seeds["start"], starts.values.to_numpy())
                picked = (seeds[name][wanted].tolist() for name in CONTEXT.names[:-1])
                for anchor, start, at, stop in zip(*picked):
                    owners.append(owner)
                    joined = b" ".join(words[start:stop]).decode(
                        errors="backslashreplace"
                    )
                    rows.append((anchor, start, at, stop, joined))
            if rows:
                found = pa.record_batch(
                    [list(column) for column in zip(*rows)], CONTEXT
                )
                yield found.add_column(0, "doc", batch["doc"].take(owners))


def _shared_seeds(texts: DataFrame, winnower: _Winnower, stage: Stage) -> DataFrame:
    """The seeds whose anchor occurs more than once."""

    def seed_lists(batch: pa.Array) -> pa.Array:
        return winnower.seed_lists(batch)

    with scratch_stages(texts.sparkSession) as briefly:
        listed = texts.select(
            "doc", arrow_udf(seed_lists, SEEDS_TYPE)("text").alias("seeds")
        )
        return stage(
            _with_shared_anchor(briefly(listed).select("doc", inline("seeds")))
        )


def _with_shared_anchor(rows: DataFrame) -> DataFrame:
    shared = rows.groupBy("anchor").count().filter(col("count") > 1)
    return lookup(rows, shared.select("anchor"), "anchor", "left_semi")


def _earliest(stretches: DataFrame, digest: str) -> DataFrame:
    return stretches.groupBy("anchor", digest).agg(
        F.min(struct("doc", "start")).alias("first")
    )


def _later(stretches: DataFrame, earliest: DataFrame, digest: str) -> DataFrame:
    """The stretches that equal an earlier one from end to end."""
    paired = lookup(stretches, earliest, ["anchor", digest], "inner")
    return paired.filter(struct("doc", "start") > col("first")).select(
        "doc", "start", "stop"
    )


def _contested_contexts(
    firsts: DataFrame, texts: DataFrame, winnower: _Winnower
) -> DataFrame:
    """Fetch the words of each distinct context of the anchors that have several."""
    wanted = (
        _with_shared_anchor(firsts)
        .groupBy(col("first.doc").alias("doc"))
        .agg(collect_list("first.start").alias("starts"))
    )
    return lookup(texts, wanted, "doc", "inner").mapInArrow(
        winnower.contexts, CONTEXT_COLUMNS
    )


def _extended(contexts: DataFrame) -> DataFrame:
    """Add ``low`` and ``high``, the extent of each later seed's match with its anchor's first."""
    seed = struct("doc", "start", "at", "words")
    leaders = contexts.groupBy("anchor").agg(F.min(seed).alias("leader"))
    leader = col("leader")

    def sides(of: Column) -> tuple[Column, Column]:
        words = split(of["words"], " ")
        lead_in = of["at"] - of["start"]
        return reverse(F.slice(words, 1, lead_in)), F.slice(
            words, lead_in + 1, size(words)
        )

    def agreeing(own: Column, other: Column) -> Column:
        same = array_append(zip_with(own, other, equal_null), False)
        return array_position(same, False).cast("int") - 1

    leftwards, rightwards = map(agreeing, sides(seed), sides(leader))
    return (
        lookup(contexts, leaders, "anchor", "inner")
        .filter(seed > leader)
        .withColumns({"low": col("at") - leftwards, "high": col("at") + rightwards})
        .drop("leader")
    )


def _long_matches(extended: DataFrame, min_words: int) -> DataFrame:
    long_enough = extended.filter(col("high") - col("low") >= min_words)
    return long_enough.select(
        "doc", col("low").alias("start"), col("high").alias("stop")
    )


def _unmatched_repeats(extended: DataFrame, min_words: int, stage: Stage) -> DataFrame:
    """Repeats between later seeds of an anchor that its first seed does not share.

    If one occurrence of a window lies outside its seed's match then all of them do, so these
    windows need only be compared with each other.
    """
    begin = col("begin")
    window = F.slice("words", begin - col("start") + 1, min_words)
    windows = stage(
        extended.withColumn("words", split("words", " "))
        .withColumn("begin", explode(sequence("start", col("stop") - min_words)))
        .filter((begin < col("low")) | (begin + min_words > col("high")))
        .select(
            "doc",
            "anchor",
            xxhash64(window).alias("window"),
            begin.alias("start"),
            (begin + min_words).alias("stop"),
        )
    )
    return _later(windows, _earliest(windows, "window"), "window")


def _cut(text: bytes | None, spans: list[dict]) -> dict:
    """Remove each span of words with the white space after it, or before it at the text's end."""
    codes = np.frombuffer(b" " + (text or b"") + b" ", np.uint8)
    in_word = (codes != 32) & ((codes < 9) | (codes > 13))
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    if spans:
        pieces, resume = [], 0
        for span in spans:
            if span["stop"] < len(starts):
                pieces.append(text[resume : starts[span["start"]]])
                resume = starts[span["stop"]]
            else:
                pieces.append(
                    text[resume : ends[span["start"] - 1]] if span["start"] else b""
                )
                resume = len(text)
        text = b"".join([*pieces, text[resume:]])
    return {
        "text": None if text is None else text.decode(errors="replace"),
        "n_words": len(starts),
    }


def _cut_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = map(_cut, texts.to_pylist(), spans.to_pylist())
    return pa.array(results, pa.struct({"text": pa.string(), "n_words": pa.int64()}))
