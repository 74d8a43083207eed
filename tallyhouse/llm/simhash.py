"""Near-duplicate detection using SimHash and multi-index hashing.

Fingerprints that differ in few bits differ in even fewer within one of their segments. Each
segment is therefore the key of a hash table, probed with the small Hamming ball around the query
segment (Norouzi, Punjani and Fleet, 2012). Candidate matches are then verified on all 64 bits.
"""

from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    coalesce,
    col,
    explode,
    lit,
    shiftleft,
    shiftrightunsigned,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.corpus import (
    KEY_TYPE,
    join_results,
    document_key,
    staged,
    text_or_empty,
    configure_session,
    temp_column_name,
)
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.joins import lookup_join, anti_join, union_by_name

FINGERPRINT_BITS = 64
HASH_SEED = 42
SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """Compute a 64-bit fingerprint by strict bitwise majority vote over XXH64 shingle hashes.

    Shingles are space-joined word n-grams with A-Z lowercased. A text shorter than
    ``shingle_words`` is a single shingle; a null text or one without words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1.")

    def compute_fingerprint(text_bytes: bytes | None) -> int:
        words = (text_bytes or b"").lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), ">u8")
        bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
        for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
        )

    def compute_fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(map(compute_fingerprint, texts.to_pylist()), pa.int64())

    return arrow_udf(compute_fingerprint_batch, "long")(text.cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Add ``fingerprint``, ``component_id`` and ``kept``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits.
    ``component_id`` is the smallest id in a document's connected component, and ``kept`` marks the
    first document of each component.

    Null and empty texts have fingerprint 0 and are linked like any others. Null ids sort last; a
    component with only null ids has a null ``component_id``. Rows with the same id and text get the
    same result. Other columns pass through unless their names collide with the added columns.
    """
    results = _build_duplicate_groups(docs, shingle_words, max_distance)
    output_cols = results.columns[1:]
    return join_results(
        docs,
        document_key(),
        results,
        lambda row: {name: row[name] for name in output_cols},
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return exactly one row per group, its first document, with the columns of ``docs``.

    The join and the deduplication share a key, so the texts are shuffled only once.
    """
    join_key = temp_column_name()
    kept_keys = (
        _build_duplicate_groups(docs, shingle_words, max_distance)
        .filter("kept")
        .select(col("doc").alias(join_key))
    )
    # Cast up front: an implicit cast in the join would hide the existing partitioning by key.
    keyed_docs = docs.withColumn(join_key, document_key().cast(KEY_TYPE))
    return (
        lookup_join(keyed_docs, kept_keys, join_key, "inner")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _build_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct ``doc`` with the columns that ``find_near_duplicate_groups`` adds."""
    configure_session(docs.sparkSession)
    fingerprint = simhash(text_or_empty(), shingle_words).alias("fingerprint")
    doc_fingerprints = staged(
        docs.select(document_key().alias("doc"), "doc_id", fingerprint).distinct()
    )
    first_doc_aggs = [F.min("doc_id").alias("doc_id"), F.min("doc").alias("doc")]
    distinct_fingerprints = staged(
        doc_fingerprints.groupBy("fingerprint").agg(*first_doc_aggs)
    )
    roots = connected_components(
        find_hamming_links(distinct_fingerprints.select("fingerprint"), max_distance)
    )
    fingerprint_roots = distinct_fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    fingerprint_roots = fingerprint_roots.withColumn(
        "root", coalesce("root", "fingerprint")
    )
    groups = fingerprint_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.min("doc").alias("first")
    )
    fingerprint_groups = lookup_join(
        fingerprint_roots.select("fingerprint", "root"), groups, "root"
    )
    return lookup_join(doc_fingerprints, fingerprint_groups, "fingerprint").select(
        "doc", "fingerprint", "component_id", (col("doc") == col("first")).alias("kept")
    )


def find_hamming_links(
    fingerprints: DataFrame,
    max_distance: int,
    segments: int = 2,
    max_bucket_size: int = 32,
) -> DataFrame:
    """Return edges (``fingerprint``, ``other``) between fingerprints within ``max_distance`` bits.

    The edges yield the same connected components as linking every such pair.

    ``fingerprints`` must be distinct. Buckets larger than ``max_bucket_size`` skip the pairwise
    join; fingerprints that probe them are linked by ``_links_through_midpoints``, which is linear.
    """
    if max_distance < 0 or segments < 1 or FINGERPRINT_BITS % segments:
        raise ValueError(
            f"max_distance must not be negative, and segments must divide {FINGERPRINT_BITS}."
        )
    fingerprint = col("fingerprint")
    segment_bits = FINGERPRINT_BITS // segments
    join_keys = ["segment", "bucket"]
    tables, probes = [], []
    for segment in range(min(segments, max_distance + 1)):
        bucket = shiftrightunsigned(
            shiftleft(fingerprint, segment * segment_bits),
            FINGERPRINT_BITS - segment_bits,
        )
        table = fingerprints.withColumns({"segment": lit(segment), "bucket": bucket})
        segment_probes = _explode_hamming_ball(
            table, "bucket", segment_bits, (max_distance - segment) // segments
        )
        tables.append(table)
        # Matches are symmetric, so probe in one direction only.
        probes.append(segment_probes.filter(col("bucket") <= bucket))
    table = union_by_name(tables)
    skewed_buckets = staged(
        table.groupBy(join_keys)
        .count()
        .filter(col("count") > max_bucket_size)
        .select(join_keys)
    )
    entries = union_by_name(
        [
            anti_join(table, skewed_buckets, join_keys).select(
                *join_keys, fingerprint.alias("other")
            ),
            skewed_buckets,
        ]
    )
    is_skewed = col("other").isNull()
    is_near_duplicate = bit_count(fingerprint.bitwiseXOR(col("other"))).between(
        1, max_distance
    )
    candidates = lookup_join(union_by_name(probes), entries, join_keys, "inner")
    matches = staged(candidates.filter(is_skewed | is_near_duplicate).drop(*join_keys))
    skewed_fingerprints = matches.filter(is_skewed).select("fingerprint").distinct()
    return matches.filter(~is_skewed).unionByName(
        _links_through_midpoints(skewed_fingerprints, max_distance)
    )


def _explode_hamming_ball(
    df: DataFrame, column: str, n_bits: int, radius: int
) -> DataFrame:
    """Emit one row for each way to flip up to ``radius`` of the low ``n_bits`` of ``column``."""
    xor_masks = [
        int.from_bytes(
            sum(1 << bit for bit in bits).to_bytes(FINGERPRINT_BITS // 8), signed=True
        )
        for distance in range(radius + 1)
        for bits in combinations(range(n_bits), distance)
    ]
    exploded = df.withColumn("flip", explode(lit(xor_masks).cast("array<long>")))
    return exploded.withColumn(column, col(column).bitwiseXOR(col("flip"))).drop("flip")


def _links_through_midpoints(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Link fingerprints within ``max_distance`` bits by joining on a shared midpoint.

    Two fingerprints match if and only if their half-distance Hamming balls intersect. Both then
    match every other fingerprint close to that midpoint, so linking to the smallest is enough.
    """
    centres = fingerprints.withColumn("midpoint", col("fingerprint"))
    inner_ball = _explode_hamming_ball(
        centres, "midpoint", FINGERPRINT_BITS, max_distance // 2
    )
    outer_ball = _explode_hamming_ball(
        centres, "midpoint", FINGERPRINT_BITS, max_distance - max_distance // 2
    )
    min_by_midpoint = inner_ball.groupBy("midpoint").agg(
        F.min("fingerprint").alias("other")
    )
    links = lookup_join(outer_ball, min_by_midpoint, "midpoint", "inner").drop(
        "midpoint"
    )
    return links.filter(col("fingerprint") != col("other"))
