"""Statistical tests, as column expressions, to separate random keys from words, names and paths.

A string's encoding is the smallest alphabet containing all its characters. Three tests run over
that alphabet: chi-squared uniformity, character-class runs, and lag-one serial correlation.

Passing these tests does not prove randomness, since they have little power on short strings, so
two p-values are computed. `p_random` combines the three tests by Fisher's method and filters out
counters and patterns. `p_ordinary` tests the opposite null hypothesis: that the string repeats
characters and stays in one class as often as human-written text. It can only be small for long
strings, and it is the p-value used for false discovery rate control.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    call_function,
    cbrt,
    coalesce,
    col,
    desc,
    exp,
    floor,
    inline,
    least,
    length,
    lit,
    log,
    log10,
    log2,
    position,
    regexp_count,
    replace,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

# The character classes of each encoding, from the smallest alphabet to the largest.
ENCODINGS = {
    "decimal": ["01234", "56789"],
    "hex": [digits, "abcdef"],
    "upper_hex": [digits, "ABCDEF"],
    "base32": [ascii_uppercase, "234567"],
    "base36": [digits, ascii_lowercase],
    "upper_base36": [digits, ascii_uppercase],
    "base62": [digits, ascii_uppercase, ascii_lowercase],
    "base64": [ascii_uppercase, ascii_lowercase, digits, "+/"],
    "base64url": [ascii_uppercase, ascii_lowercase, digits, "-_"],
}

# Minimum character repeat rate and maximum class transition rate of ordinary text, as multiples
# of the rates for random strings.
ORDINARY_REPEATS, ORDINARY_CHANGES = 2.5, 0.5

# A string with `p_random` below this is non-random, even if it does not resemble ordinary text.
SIGNIFICANCE_LEVEL = 1e-4

# P-values are binned on a log scale: bins per decade, and the maximum bin index.
_STEPS_PER_DECADE, _STEPS = 10, 200


def _normal_upper_tail(z: Column) -> Column:
    """Approximate standard normal P(Z > z) to 0.3% relative error (Börjesson and Sundberg, 1979)."""
    x = least(F.abs(z), lit(30.0))
    tail = (
        exp(-x * x / 2)
        / math.sqrt(2 * math.pi)
        / (0.661 * x + 0.339 * sqrt(x * x + 5.51))
    )
    return when(z >= 0, tail).otherwise(1 - tail)


def _detect_encoding(token: Column) -> Column:
    """Return the first matching encoding and the probabilities that 2 or 3 draws share a class."""
    branches = []
    for name, classes in ENCODINGS.items():
        alphabet = "".join(classes)
        class_probs = [len(chars) / len(alphabet) for chars in classes]
        class_labels = "".join(chars[0] * len(chars) for chars in classes)
        encoding_info = struct(
            lit(name).alias("encoding"),
            lit(alphabet).alias("alphabet"),
            lit(class_labels).alias("class_marks"),
            lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
            lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
        )
        branches.append(when(translate(token, alphabet, "") == "", encoding_info))
    return coalesce(*branches)


def _with_token_statistics(candidates: DataFrame) -> DataFrame:
    """Add counts of equal character pairs and class transitions, and the lag-one product sum."""
    n, k = col("n"), col("k")
    characters = split("token", "")
    encoded = (
        candidates.select(
            "*", inline(array_compact(array(_detect_encoding(col("token")))))
        )
        .withColumns({"n": length("token").cast("bigint"), "k": length("alphabet")})
        .withColumn(
            "codes", transform(characters, lambda char: position(char, "alphabet"))
        )
    )

    def sum_array(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    counts = transform(
        split("alphabet", ""), lambda char: n - length(replace("token", char))
    )
    classes = call_function(
        "translate", col("token"), col("alphabet"), col("class_marks")
    )
    mean = (k + 1) / 2
    lagged, current = (F.slice("codes", start, size("codes") - 1) for start in (1, 2))
    return encoded.withColumns(
        {
            "equal_pairs": sum_array(
                transform(counts, lambda count: count * (count - 1) / 2)
            ),
            "changes": regexp_count(classes, lit(r"(.)(?!\1|$)")),
            "products": sum_array(
                zip_with(lagged, current, lambda a, b: (a - mean) * (b - mean))
            ),
        }
    )


def run_randomness_tests(candidates: DataFrame) -> DataFrame:
    """Test each `token` of three or more characters; rows that match no encoding are dropped.

    Adds `encoding`, the z-scores `z_uniform`, `z_runs` and `z_serial`, and the two p-values.
    """
    n = col("n")
    k = col("k")
    p_same = col("two_alike")
    equal_pairs = col("equal_pairs")
    changes = col("changes")
    chi_squared = k * (n + 2 * equal_pairs) / n - n
    # The cube root of chi-squared is approximately normal (Wilson and Hilferty, 1931).
    root_variance = 2 / (9 * (k - 1))
    runs_variance = (n - 1) * p_same * (1 - p_same) + 2 * (n - 2) * (
        col("three_alike") - p_same**2
    )
    p_repeat = ORDINARY_REPEATS / k
    p_change = ORDINARY_CHANGES * (1 - p_same)
    n_pairs = n * (n - 1) / 2
    # With non-uniform letter frequencies, as in English, pairs sharing a position are correlated.
    pairs_variance = (
        n_pairs * p_repeat * (1 - p_repeat) + n_pairs * (n - 2) * p_repeat**2 / 2
    )
    z_repeat_deficit = (n_pairs * p_repeat - equal_pairs) / sqrt(pairs_variance)
    z_change_excess = (changes - (n - 1) * p_change) / sqrt(
        (n - 1) * p_change * (1 - p_change)
    )
    z_scores = {
        "z_uniform": (cbrt(chi_squared / (k - 1)) - 1 + root_variance)
        / sqrt(root_variance),
        "z_runs": (changes - (n - 1) * (1 - p_same)) / sqrt(runs_variance),
        "z_serial": col("products") / ((k * k - 1) / 12) / sqrt(n - 1),
    }
    neg_log_p = col("surprise")
    return (
        _with_token_statistics(candidates)
        .withColumns(
            {
                **z_scores,
                "z_ordinary": (z_repeat_deficit + z_change_excess) / math.sqrt(2),
            }
        )
        .withColumn(
            "surprise",
            -sum(log(2 * _normal_upper_tail(F.abs(name))) for name in z_scores),
        )
        .select(
            *candidates.columns,
            "encoding",
            *z_scores,
            (exp(-neg_log_p) * (1 + neg_log_p + neg_log_p**2 / 2)).alias("p_random"),
            _normal_upper_tail(col("z_ordinary")).alias("p_ordinary"),
        )
    )


def with_q_values(test_results: DataFrame) -> DataFrame:
    """Add `q_value`: the lowest false discovery rate at which a token is classified as random.

    The Benjamini-Hochberg procedure runs per encoding and power-of-two length bucket, so a large
    number of short words only tightens the threshold for short strings. It runs on a histogram of
    p-values, rounded up, which has at most about ten thousand rows regardless of corpus size.
    """
    p_value = when(col("p_random") >= SIGNIFICANCE_LEVEL, col("p_ordinary")).otherwise(
        1.0
    )
    binned = test_results.withColumns(
        {
            "band": floor(log2(length("token") + 0.5)),
            "step": least(floor(-_STEPS_PER_DECADE * log10(p_value)), lit(_STEPS)),
        }
    )
    bin_keys = ["encoding", "band", "step"]
    family_window = Window.partitionBy("encoding", "band")
    expected = F.sum("count").over(family_window) * F.pow(
        10.0, -col("step") / _STEPS_PER_DECADE
    )
    q_values = (
        binned.groupBy(bin_keys)
        .count()
        .withColumn(
            "rate", expected / F.sum("count").over(family_window.orderBy(desc("step")))
        )
        .select(
            *bin_keys,
            F.min("rate").over(family_window.orderBy("step")).alias("q_value"),
        )
    )
    return binned.join(broadcast(q_values), bin_keys).select(
        *test_results.columns, "q_value"
    )
