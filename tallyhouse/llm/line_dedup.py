"""Deduplicate runs of lines across a corpus using a suffix array over line ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    count,
    explode,
    flatten,
    get,
    greatest,
    lead,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    WHITE_SPACE,
    Stage,
    join_results,
    total_span_length,
    document_key,
    let,
    merge_spans,
    scratch_stages,
    staged,
    configure_session,
)
from tallyhouse.llm.suffix_array import (
    assign_ordered_ids,
    rank_suffixes,
    build_suffix_array,
)
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.ordered import running_max, with_running


def remove_repeated_lines(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 1
) -> DataFrame:
    """Remove from ``text`` each run of lines that also starts earlier in the corpus.

    By default all duplicate lines are removed, regardless of length. Runs shorter than
    ``min_lines`` lines or ``min_chars`` characters are retained. Lines are split on line feeds and
    trimmed before comparison. Blank lines neither count toward nor break a run; they are attached
    to the preceding line. The first occurrence is kept, and runs are matched on the original input.

    Adds ``removed_runs``, the maximal removed line ranges (0-based, ``stop`` exclusive), and
    ``n_removed_lines``. A fully duplicated document keeps its row with empty text, and null text
    stays null. Rows with the same id and text are treated as one document and get the same result;
    null ids sort last. Other columns pass through unless they share a name with an added column.
    """
    if min_lines < 1 or min_chars < 1:
        raise ValueError("min_lines and min_chars must be at least 1.")
    configure_session(docs.sparkSession)
    with scratch_stages(docs.sparkSession) as stage:
        lines = stage(
            _build_line_sequences(stage(_explode_lines(docs)), min_lines, min_chars)
        )
        symbols = lines.select("at", "first", "end", "symbol", "shortest", "longest")
        duplicates = _find_duplicate_positions(rank_suffixes(symbols, stage), stage)
        runs = staged(merge_spans(lines.join(duplicates, "at", "left_semi")))
    return join_results(
        docs, document_key(), runs, lambda result: _remove_line_runs(result["spans"])
    )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line; ``start`` to ``stop`` includes trailing blank lines."""
    numbered_lines = transform(
        "lines",
        lambda line, line_number: struct(
            line_number.alias("start"), btrim(line, lit(WHITE_SPACE)).alias("line")
        ),
    )

    def with_stops(non_blank: Column) -> Column:
        def with_stop(line: Column, index: Column) -> Column:
            return line.withField(
                "stop", coalesce(get(non_blank, index + 1)["start"], "n_lines")
            )

        return transform(non_blank, with_stop)

    non_blank = let(
        F.filter(numbered_lines, lambda entry: entry["line"] != ""), with_stops
    )
    line = col("col.line")
    return (
        docs.select(document_key().alias("doc"), split("text", "\n").alias("lines"))
        .withColumn("n_lines", size("lines"))
        .select("doc", posexplode(non_blank))
        .select(
            "doc",
            "pos",
            "col.start",
            "col.stop",
            F.length(line).alias("chars"),
            array(xxhash64(line), xxhash64(lit(1), line)).alias("digest"),
        )
    )


def _build_line_sequences(
    lines: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Encode contiguous segments of duplicated lines as sequences of line ids.

    Unique lines are dropped because no duplicate run can span them. Positions follow corpus order.
    At each position, only runs of ``shortest`` to ``longest`` lines need to be checked: shorter
    runs are below the thresholds, and longer ones are covered by runs starting on later lines.
    """
    duplicate_hashes = lines.groupBy("digest").count().filter(col("count") > 1)
    line_ids = assign_ordered_ids(duplicate_hashes, "digest").select(
        "digest", col("name").alias("symbol")
    )
    indexed_lines = (
        lookup_join(lines, line_ids, "digest", "inner")
        .drop("digest")
        .distinct()
        .repartitionByRange("doc")
        .sortWithinPartitions("doc", "pos")
        .withColumn("at", monotonically_increasing_id())
        .withColumn("stretch", col("pos") - col("at"))
    )
    segment_window = Window.partitionBy("doc", "stretch")
    offset_window = segment_window.orderBy("offset")
    lookahead = offset_window.rangeBetween(0, min_chars - 1)
    end = F.max("at").over(segment_window) + 1
    is_eligible = (end - col("at") >= min_lines) & (
        F.sum("chars").over(lookahead) >= min_chars
    )
    shortest = when(is_eligible, greatest(count("*").over(lookahead), lit(min_lines)))
    next_shortest = coalesce(
        lead("shortest").over(offset_window), col("end") - col("at")
    )
    offset = F.sum("chars").over(segment_window.orderBy("at")) - col("chars")
    return (
        indexed_lines.withColumn("offset", offset)
        .withColumns(
            {
                "first": F.min("at").over(segment_window),
                "end": end,
                "shortest": shortest,
            }
        )
        .withColumn("longest", greatest("shortest", next_shortest))
        .select(
            "doc",
            "start",
            "stop",
            "at",
            "first",
            "end",
            "symbol",
            "shortest",
            "longest",
        )
    )


def _find_duplicate_positions(suffixes: DataFrame, stage: Stage) -> DataFrame:
    """Return the positions covered by a run that has an earlier occurrence.

    Suffixes starting with the same run form a contiguous interval of the suffix array, in which
    the longest common prefix (LCP) of adjacent suffixes is at least the run length.
    """
    length = col("length")
    runs = build_suffix_array(suffixes, stage).select(
        "slot",
        "rank",
        "at",
        "lcp",
        explode(sequence("shortest", "longest")).alias("length"),
    )
    interval_start = running_max(when(col("lcp") < length, col("slot")))
    runs = stage(
        with_running(runs, ["slot"], {"interval": interval_start}, by="length")
    )
    originals = runs.groupBy("length", "interval").agg(F.min("at").alias("original"))
    by_rank = lookup_join(runs, originals, ["length", "interval"]).select(
        "rank", "length", "original"
    )
    duplicates = lookup_join(suffixes, by_rank, "rank", "inner").filter(
        col("at") > col("original")
    )
    spans = duplicates.groupBy("at").agg(F.max(col("at") + length - 1).alias("last"))
    return spans.select(explode(sequence("at", "last")).alias("at"))


def _remove_line_runs(runs: Column) -> dict[str, Column]:
    def join_remaining_lines(lines: Column) -> Column:
        removed_indices = flatten(
            transform(runs, lambda run: sequence(run["start"], run["stop"] - 1))
        )
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    removed_runs = coalesce(runs, array())
    return {
        "text": when(runs.isNull(), col("text")).otherwise(
            let(split("text", "\n"), join_remaining_lines)
        ),
        "n_removed_lines": total_span_length(removed_runs),
        "removed_runs": removed_runs,
    }
