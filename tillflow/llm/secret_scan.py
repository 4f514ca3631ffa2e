"""Detect and redact credentials using only built-in SQL functions.

Three regexes match common credential formats. Any other long run of key characters is reported as
kind `random` if the `randomness` tests flag it at a corpus-wide false discovery rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    rtrim,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from tillflow.llm import documents
from tillflow.llm.cluster import store
from tillflow.llm.randomness import run_randomness_tests, with_q_values
from tillflow.relational.joins import skew_join
from tillflow.sources.folders import temporary_folder

# The regex for each kind of span. Spans with the same start are listed in this order.
PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)"
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "random": r"[A-Za-z0-9+/_-]{20,}=*",
}
MIN_ASSIGNED_VALUE_LENGTH = 6
REDACTED = "[SECRET]"

_SPAN_COLUMNS = ["kind", "start", "value_start", "end", "encoding", "q_value"]


def _find_pattern_matches(docs: DataFrame) -> DataFrame:
    """Locate each pattern's leftmost matches using a running sum of gap and match lengths.

    Matches are ASCII, so adding `extra_bytes` converts any of a match's offsets to a byte offset.
    """
    text = col("text")
    pattern_matches = [
        struct(
            lit(rank).alias("rank"),
            lit(kind).alias("kind"),
            regexp_extract_all(text, lit(pattern), 0).alias("match"),
        )
        for rank, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    splits = [
        when(col("kind") == kind, split(text, PATTERNS[kind])) for kind in PATTERNS
    ]
    gaps = coalesce(*splits).alias("gap")
    gap_sizes = [
        F.length("step.gap").alias("gap"),
        octet_length("step.gap").alias("gap_bytes"),
    ]
    gap_match_pairs = posexplode(arrays_zip(gaps, "match")).alias("number", "step")
    matches = (
        docs.select(documents.row_key(), documents.text())
        .select("*", inline(array(pattern_matches)))
        .filter(size("match") > 0)
        .select("row_key", "rank", "kind", gap_match_pairs)
        .select("row_key", "rank", "kind", "number", "step.match", *gap_sizes)
        .filter("match IS NOT NULL")
        .distinct()
    )
    running_window = Window.partitionBy("row_key", "rank").orderBy("number")
    end = F.sum(col("gap") + F.length("match")).over(running_window)
    extra_bytes = F.sum(col("gap_bytes") - col("gap")).over(running_window)
    assigned_value = regexp_extract("match", PATTERNS["assign"], 2)
    return (
        matches.withColumns({"end": end, "extra_bytes": extra_bytes})
        .withColumn(
            "value",
            when(col("kind") == "assign", assigned_value).otherwise(col("match")),
        )
        .filter(F.length("value") >= MIN_ASSIGNED_VALUE_LENGTH)
        .select(
            "row_key",
            (col("end") - F.length("match")).alias("start"),
            "rank",
            "kind",
            (col("end") - F.length("value")).alias("value_start"),
            "end",
            "extra_bytes",
            when(col("kind") == "random", rtrim("value", lit("="))).alias("token"),
        )
    )


def _reached(*order: str) -> Column:
    """Return the maximum end offset of the document's preceding spans, or -1 for the first span."""
    window = Window.partitionBy("row_key").orderBy(*order)
    max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return coalesce(max_end, lit(-1))


def _materialize_secret_spans(
    docs: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Materialize one row per span and delete the temporary files that contain the raw secrets."""
    with temporary_folder(docs.sparkSession) as temp_dir:
        matches = store(_find_pattern_matches(docs), temp_dir)
        test_results = store(
            run_randomness_tests(matches.filter("kind = 'random'")), temp_dir
        )
        random_spans = with_q_values(test_results).filter(
            col("q_value") <= false_discovery_rate
        )
        spans = matches.filter("kind <> 'random'").unionByName(
            random_spans, allowMissingColumns=True
        )
        return store(
            spans.withColumn("reached", _reached("start", "rank"))
            .filter("kind <> 'random' OR end > reached")
            .select("row_key", "rank", "extra_bytes", *_SPAN_COLUMNS)
        )


def find_secrets(docs: DataFrame, false_discovery_rate: float = 0.01) -> DataFrame:
    """Return each row's `doc_id` and secret `spans`, ordered by start and then by kind.

    Each span has a `kind` and zero-based code point offsets `start`, `value_start` and `end`
    (exclusive); an assignment's value starts after its name. Spans of different kinds may overlap,
    but a random span is dropped if another span covers it. Random spans also have an `encoding`
    and a `q_value`. Null or empty text has no spans. Duplicate rows are tested once and get the
    same spans.
    """
    span = struct(_SPAN_COLUMNS).alias("span")
    sorted_spans = sort_array(collect_list(struct("start", "rank", span)))
    spans_by_row = (
        _materialize_secret_spans(docs, false_discovery_rate)
        .groupBy("row_key")
        .agg(sorted_spans.alias("spans"))
    )
    joined = skew_join(
        docs.select(documents.row_key()), spans_by_row, "row_key", "left"
    )
    return joined.select(
        "row_key.doc_id", coalesce("spans.span", array()).alias("spans")
    )


def _build_redacted_text(
    text: Column, keep_ranges: Column, tail_start: Column
) -> Column:
    """Join the byte ranges in `keep_ranges` and the suffix from `tail_start` with `REDACTED`.

    Slices by byte because slicing by code point would rescan the text from the start per range.
    """

    def splice(utf8: Column) -> Column:
        parts = transform(
            keep_ranges,
            lambda span: utf8.substr(span.start + 1, span.value_start - span.start),
        )
        parts = array_append(parts, substr(utf8, tail_start + 1))
        return array_join(parts.cast("array<string>"), REDACTED)

    # Bind the bytes to a lambda argument so they are copied out of the row only once.
    return transform(array(text.cast("binary")), splice)[0]


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = 0.01,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret value, or group of overlapping values, in `text` with `REDACTED`.

    In redacted rows, invalid UTF-8 bytes become U+FFFD and `length_column`, if given, is set to the
    new length. All other rows, including those with null text, are returned unchanged.
    """
    byte_offsets = {
        name: col(name) + col("extra_bytes") for name in ("value_start", "end")
    }
    spans = _materialize_secret_spans(docs, false_discovery_rate).withColumns(
        byte_offsets
    )
    spans = spans.withColumn("reached", _reached("value_start", "rank"))
    keep_range = struct(greatest("reached", lit(0)).alias("start"), "value_start")
    ranges_by_row = spans.groupBy("row_key").agg(
        sort_array(collect_list(when(expr("value_start > reached"), keep_range))).alias(
            "kept"
        ),
        F.max("end").alias("tail"),
    )
    document = col("document")
    redacted_text = _build_redacted_text(
        make_valid_utf8(document["text"]), col("kept"), col("tail")
    )
    redacted_doc = document.withField("text", redacted_text)
    if length_column:
        length = F.length(redacted_text).cast(docs.schema[length_column].dataType)
        redacted_doc = redacted_doc.withField(length_column, length)
    joined = skew_join(
        documents.nest_with_row_key(docs), ranges_by_row, "row_key", "left"
    )
    result = when(col("tail").isNull(), document).otherwise(redacted_doc)
    return joined.select(result.alias("document")).select("document.*")
