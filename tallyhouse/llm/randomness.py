"""Statistical tests for whether a token could be a uniformly random string in its encoding.

The tests are the classic ones for random sequences (Knuth, volume 2, section 3.3). Each gives a
p-value under the hypothesis that the token is random, so names, words and paths get small values.
"""

from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    cbrt,
    ceil,
    coalesce,
    col,
    create_map,
    exp,
    greatest,
    instr,
    least,
    lit,
    log10,
    octet_length,
    replace,
    size,
    split,
    sqrt,
    transform,
    when,
    zip_with,
)

from tallyhouse.llm.corpus import let, total

# Alphabets used to encode keys, smallest first, each split into character classes.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper_hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper_base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
    "mixed_base64": (ascii_uppercase, ascii_lowercase, digits + "+/-_"),
}

# P-values are rounded up to this many steps per power of ten to bound the histogram size.
STEPS_PER_DECADE = 100
MIN_P_VALUE = 1e-30


def infer_encoding(token: Column) -> Column:
    """Return the smallest encoding containing all characters of ``token``, or null if none does."""
    candidates = (
        when(btrim(token, lit("".join(char_classes))) == "", name)
        for name, char_classes in ENCODINGS.items()
    )
    return coalesce(*candidates)


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return the Bonferroni-corrected minimum p-value across all randomness tests."""
    map_args = [
        lit(arg) for name, classes in ENCODINGS.items() for arg in (name, list(classes))
    ]
    char_classes = create_map(*map_args)[encoding]

    def run_tests(alphabet: Column) -> Column:
        alphabet_size = F.length(alphabet).cast("double")
        centred = transform(
            split(token, ""), lambda c: instr(alphabet, c) - (alphabet_size + 1) / 2
        )
        sequence_p_value = let(
            centred,
            lambda values: least(
                _runs_test(values), _serial_correlation_test(values, alphabet_size)
            ),
        )
        frequency_p_values = [
            _chi_squared_test(token, bins, alphabet_size)
            for bins in (split(alphabet, ""), char_classes)
        ]
        return 4 * least(sequence_p_value, *frequency_p_values)

    p_value = let(array_join(char_classes, ""), run_tests)
    clamped = greatest(least(p_value, lit(1.0)), lit(MIN_P_VALUE))
    return F.pow(10, ceil(log10(clamped) * STEPS_PER_DECADE) / STEPS_PER_DECADE)


def _normal_upper_tail(z: Column) -> Column:
    """Approximate the normal upper tail with the logistic fit of Bowling et al. (2009)."""
    return let(z, lambda value: 1 / (1 + exp(0.07056 * value**3 + 1.5976 * value)))


def _chi_squared_test(token: Column, bins: Column, alphabet_size: Column) -> Column:
    """Return the chi-squared p-value over ``bins``, each a string of alphabet characters."""

    def add_bin_term(statistic: Column, bin_chars: Column) -> Column:
        length = octet_length(token)
        observed = total(
            split(bin_chars, ""), lambda c: length - octet_length(replace(token, c))
        )
        expected = length / alphabet_size * F.length(bin_chars)
        return statistic + (observed - expected) ** 2 / expected

    degrees_of_freedom = size(bins) - 1
    variance = 2 / (9 * degrees_of_freedom)
    # The cube root of a chi-squared variable is approximately normal (Wilson and Hilferty).
    cube_root = cbrt(aggregate(bins, lit(0.0), add_bin_term) / degrees_of_freedom)
    return _normal_upper_tail((cube_root - 1 + variance) / sqrt(variance))


def _neighbour_products(values: Column) -> Column:
    n_pairs = size(values) - 1
    return zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
    )


def _runs_test(centred: Column) -> Column:
    """Return the runs test p-value, expecting a sign change in half of all adjacent pairs."""
    n_pairs = size(centred) - 1
    n_sign_changes = size(
        F.filter(_neighbour_products(centred), lambda product: product < 0)
    )
    return 2 * _normal_upper_tail(F.abs(2 * n_sign_changes - n_pairs) / sqrt(n_pairs))


def _serial_correlation_test(centred: Column, alphabet_size: Column) -> Column:
    """Return the p-value for lag-1 serial correlation between character values."""
    product_sum = aggregate(
        _neighbour_products(centred), lit(0.0), lambda acc, x: acc + x
    )
    variance = (alphabet_size**2 - 1) / 12
    return 2 * _normal_upper_tail(
        F.abs(product_sum) / variance / sqrt(size(centred) - 1)
    )


def compute_fdr_thresholds(
    test_results: DataFrame, strata: list[str], false_discovery_rate: float
) -> DataFrame:
    """Return the largest ``p_value`` rejected by the Benjamini-Hochberg procedure per stratum.

    Operates on counts of the rounded p-values, so no task sees more than a few thousand rows.
    """
    stratum_window = Window.partitionBy(*strata)
    cumulative_fraction = F.sum("count").over(
        stratum_window.orderBy("p_value")
    ) / F.sum("count").over(stratum_window)
    return (
        test_results.groupBy(*strata, "p_value")
        .count()
        .withColumn("allowed", false_discovery_rate * cumulative_fraction)
        .filter(col("p_value") <= col("allowed"))
        .groupBy(*strata)
        .agg(F.max("p_value").alias("rejected_up_to"))
    )
