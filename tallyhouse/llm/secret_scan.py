"""Secret detection using known patterns and encoding-specific randomness tests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    floor,
    length,
    lit,
    log2,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import (
    join_results,
    document_key,
    let,
    staged,
    text_or_empty,
    configure_session,
)
from tallyhouse.llm.randomness import (
    infer_encoding,
    randomness_p_value,
    compute_fdr_thresholds,
)

# Regex for each kind of finding. Findings with the same start offset are listed in this order.
PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"([A-Za-z0-9+/_.=-]+)",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}={0,2}",
}
# Regexes for keys embedded in a token that mixes symbols from both base64 alphabets.
SUBSTRING_PATTERNS = {
    "base64": r"[A-Za-z0-9+/]{20,}={0,2}",
    "base64url": r"[A-Za-z0-9_-]{20,}={0,2}",
}
KNOWN_SECRET_KINDS = ("assign", "access", "hex")
MIN_ASSIGNED_VALUE_LENGTH = 6


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.02) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and exclusive ``stop``, in code points.

    Matches of ``KNOWN_SECRET_KINDS`` are always reported in full; different kinds may overlap.
    Any other token of 20 or more characters that is not just a word or a number is a candidate. It
    is reported as ``random`` unless the randomness tests reject it. The false discovery rate
    applies to those rejections: over the whole corpus, real keys make up at most
    ``false_discovery_rate`` of them. Test power depends on token length, so each encoding and
    power-of-two length bucket gets its own threshold.

    A token containing one of ``+/`` and one of ``-_``, such as a path or a URL, is tested in full,
    as is each substring matching ``SUBSTRING_PATTERNS``. Overlapping spans that look random are
    merged into one finding, which may therefore include part of the path around a key.

    A null or empty text has no findings. Duplicate rows are tested once and get the same findings.
    Other columns pass through, except an existing ``secrets``. No secret is written to disk.
    """
    configure_session(docs.sparkSession)
    matches = staged(
        _with_offsets(_score_candidates(_split_match_parts(_explode_matches(docs))))
    )
    strata = ["encoding", "length_class"]
    is_known = col("kind").isin(*KNOWN_SECRET_KINDS)
    thresholds = compute_fdr_thresholds(
        matches.filter(~is_known), strata, false_discovery_rate
    )
    max_known_stop = F.max(when(is_known, col("stop"))).over(
        Window.partitionBy("doc").orderBy("start")
    )
    kind_order = array_position(lit(list(PATTERNS)), col("kind")).alias("place")
    secret_spans = (
        # Safe to broadcast: one threshold per encoding and length bucket, a few hundred at most.
        matches.join(broadcast(thresholds), strata, "left")
        .filter(is_known | (col("p_value") > coalesce("rejected_up_to", lit(0.0))))
        .withColumn("known_until", coalesce(max_known_stop, lit(0)))
        .filter(is_known | (col("stop") > col("known_until")))
    )
    findings = (
        _merge_overlapping_spans(secret_spans)
        .groupBy("doc")
        .agg(
            sort_array(collect_list(struct("start", kind_order, "kind", "stop"))).alias(
                "found"
            )
        )
    )

    def build_output_columns(result: Column) -> dict[str, Column]:
        def to_finding(span: Column) -> Column:
            return struct(
                *(span[name].alias(name) for name in ("kind", "start", "stop"))
            )

        return {"secrets": coalesce(transform(result["found"], to_finding), array())}

    return join_results(docs, document_key(), findings, build_output_columns)


def _extract_matches(text_col: str, patterns: dict[str, str]) -> Column:
    """Extract each ``match`` with its ``kind`` and ``gap`` from the previous match of that kind."""

    def match_pattern(kind: str, pattern: str) -> Column:
        def to_match_struct(match: Column, gap: Column) -> Column:
            return struct(
                lit(kind).alias("kind"), length(gap).alias("gap"), match.alias("match")
            )

        def with_gaps(matches: Column) -> Column:
            gaps = F.slice(split(text_col, pattern), 1, size(matches))
            match_structs = zip_with(matches, gaps, to_match_struct)
            return when(size(matches) > 0, match_structs).otherwise(array())

        return let(regexp_extract_all(text_col, lit(pattern), 0), with_gaps)

    return concat(*(match_pattern(kind, pattern) for kind, pattern in patterns.items()))


def _explode_matches(docs: DataFrame) -> DataFrame:
    """Return one row per ``match``, with the ``gap`` from the previous match of the same kind."""
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    return texts.select("doc", posexplode(_extract_matches("text", PATTERNS))).select(
        "doc", "pos", "col.*"
    )


def _split_match_parts(matches: DataFrame) -> DataFrame:
    """Emit each full match as ``part`` 0, followed by its substrings if it mixes alphabets."""
    match = col("match")
    is_mixed = (col("kind") == "random") & match.rlike("[+/]") & match.rlike("[_-]")
    full_match = array(struct("kind", lit(0).alias("gap"), "match"))
    parts = when(
        is_mixed, concat(full_match, _extract_matches("match", SUBSTRING_PATTERNS))
    ).otherwise(full_match)
    passthrough_cols = ["doc", "pos", "kind", "gap", "whole_length"]
    part_kind = col("col.kind").alias("reading")
    part_gap = col("col.gap").alias("part_gap")
    return (
        matches.withColumn("whole_length", length(match))
        .select(*passthrough_cols, posexplode(parts).alias("part", "col"))
        .select(*passthrough_cols, "part", part_kind, part_gap, "col.match")
    )


def _score_candidates(matches: DataFrame) -> DataFrame:
    """Replace each match with its length, a ``counts`` validity flag and, if tested, a p-value."""
    kind = col("kind")
    token = btrim("match", lit("="))
    is_candidate = (kind == "random") & ~token.rlike(r"^([A-Z]?[a-z]+|[A-Z]+|[0-9]+)$")
    has_encoding = col("encoding").isNotNull()
    assigned_value = regexp_extract("match", PATTERNS["assign"], 2)
    is_valid = (
        when(kind == "assign", length(assigned_value) >= MIN_ASSIGNED_VALUE_LENGTH)
        .when(kind == "random", has_encoding)
        .otherwise(True)
    )
    return matches.withColumn(
        "encoding", when(is_candidate, infer_encoding(token))
    ).select(
        "doc",
        "pos",
        "kind",
        "gap",
        "whole_length",
        "part",
        "reading",
        "part_gap",
        "encoding",
        length("match").alias("length"),
        floor(log2(length(token))).alias("length_class"),
        when(has_encoding, randomness_p_value(token, col("encoding"))).alias("p_value"),
        is_valid.alias("counts"),
    )


def _with_offsets(parts: DataFrame) -> DataFrame:
    match_window = Window.partitionBy("doc", "kind").orderBy("pos")
    part_window = Window.partitionBy("doc", "kind", "pos", "reading").orderBy("part")
    offset_increment = when(col("part") == 0, col("gap") + col("whole_length"))
    match_start = F.sum(offset_increment).over(match_window) - col("whole_length")
    return (
        parts.distinct()
        .withColumn(
            "stop",
            match_start + F.sum(col("part_gap") + col("length")).over(part_window),
        )
        .withColumn("start", col("stop") - col("length"))
        .filter("counts")
        .select("doc", "kind", "start", "stop", "encoding", "length_class", "p_value")
    )


def _merge_overlapping_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping spans of the same kind. Adjacent spans remain separate secrets."""
    span_window = Window.partitionBy("doc", "kind").orderBy("start", "stop")
    max_previous_stop = F.max("stop").over(
        span_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_group_start = col("start") >= coalesce(max_previous_stop, lit(0))
    return (
        spans.withColumn("opening", when(is_group_start, col("start")))
        .select(
            "doc", "kind", F.max("opening").over(span_window).alias("start"), "stop"
        )
        .groupBy("doc", "kind", "start")
        .agg(F.max("stop").alias("stop"))
    )
