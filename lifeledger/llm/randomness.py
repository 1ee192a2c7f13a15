"""Statistical randomness tests for tokens, implemented as Column expressions.

Each test's null hypothesis is that the symbols are independent and uniform over the alphabet of
the narrowest encoding that matches the token. Random keys pass; words, paths and identifiers fail.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from lifeledger.llm.expressions import let, total

# Character classes of each encoding, ordered from the narrowest encoding to the widest.
ENCODINGS = {
    "lower hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": ("234567", ascii_uppercase),
    "upper base36": (digits, ascii_uppercase),
    "lower base36": (digits, ascii_lowercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": ("+/" + digits, ascii_uppercase, ascii_lowercase),
    "base64url": ("-_" + digits, ascii_uppercase, ascii_lowercase),
}


def log_p_random(token: Column) -> Column:
    """Return the tests' combined log p-value (Fisher's method), or null if no encoding matches."""

    def combine_tests(classes: Column) -> Column:
        def sum_neg_log_p(codes: Column) -> Column:
            alphabet_size = F.length(F.array_join(classes, ""))
            last_class_start = alphabet_size - F.length(F.element_at(classes, -1))
            uniformity = _uniformity_test(token, classes, alphabet_size)
            return -(
                uniformity
                + _runs_test(codes, last_class_start)
                + _serial_correlation_test(codes, alphabet_size)
            )

        statistic = let(_symbol_indices(token, classes), sum_neg_log_p)
        return F.when(
            classes.isNotNull(), let(statistic, lambda x: _fisher_log_p(x, tests=4))
        )

    return let(_infer_char_classes(token), combine_tests)


def _infer_char_classes(token: Column) -> Column:
    return F.coalesce(
        *(
            F.when(
                token.rlike(f"^[{''.join(classes)}]+$"), F.array(*map(F.lit, classes))
            )
            for classes in ENCODINGS.values()
        )
    )


def _symbol_indices(token: Column, classes: Column) -> Column:
    """Return the zero-based index of each symbol in the alphabet."""
    return let(
        F.array_join(classes, ""),
        lambda alphabet: F.transform(
            F.split(token, ""), lambda symbol: F.position(symbol, alphabet) - 1
        ),
    )


def _uniformity_test(token: Column, classes: Column, alphabet_size: Column) -> Column:
    """Sum the log p-values of independent Pearson chi-squared tests between and within classes.

    A short token has too few symbols to show much beyond class imbalance, such as missing digits.
    """
    length = F.octet_length(token).cast("double")

    def count_symbols(symbols: Column) -> Column:
        return F.transform(
            F.split(symbols, ""),
            lambda symbol: length - F.octet_length(F.replace(token, symbol)),
        )

    def compute_log_p(counts: Column) -> Column:
        class_sum_sq = total(
            F.transform(counts, lambda group: total(group) ** 2 / F.size(group))
        )
        symbol_sum_sq = total(F.transform(F.flatten(counts), lambda count: count**2))
        between_log_p = _log_chi_squared_tail(
            class_sum_sq * alphabet_size / length - length, F.size(classes) - 1
        )
        within_stat = (symbol_sum_sq - class_sum_sq) * alphabet_size / length
        return between_log_p + _log_chi_squared_tail(
            within_stat, alphabet_size - F.size(classes)
        )

    return let(F.transform(classes, count_symbols), compute_log_p)


def _runs_test(codes: Column, boundary: Column) -> Column:
    """Return the Wald-Wolfowitz log p-value for runs in and outside the last character class."""
    length = F.size(codes).cast("double")

    def compute_log_p(indicators: Column) -> Column:
        transitions = _sum_adjacent_pairs(indicators, lambda a, b: F.abs(a - b))
        expected = let(
            total(indicators),
            lambda num_ones: 2 * num_ones * (length - num_ones) / length,
        )

        def compute_z_score(mean: Column) -> Column:
            stddev = F.sqrt(mean * (mean - 1) / (length - 1))
            return F.when(mean > 1, (transitions - mean) / stddev).otherwise(0.0)

        return _log_two_tailed_p(let(expected, compute_z_score))

    indicators = let(
        boundary,
        lambda cutoff: F.transform(codes, lambda code: (code >= cutoff).cast("int")),
    )
    return let(indicators, compute_log_p)


def _serial_correlation_test(codes: Column, alphabet_size: Column) -> Column:
    """Return the log p-value for lag-1 serial correlation of the symbol indices."""
    centred = let(
        (alphabet_size - 1) / 2,
        lambda mean: F.transform(codes, lambda code: code - mean),
    )
    product_sum = let(
        centred, lambda values: _sum_adjacent_pairs(values, lambda a, b: a * b)
    )
    stddev = (
        (alphabet_size * alphabet_size - 1)
        / 12
        * F.sqrt(F.greatest(F.size(codes) - 1, F.lit(1)))
    )
    return _log_two_tailed_p(product_sum / stddev)


def _sum_adjacent_pairs(values: Column, func) -> Column:
    """Sum `func` over all pairs of consecutive values."""
    num_pairs = F.size(values) - 1
    return total(
        F.zip_with(F.slice(values, 1, num_pairs), F.slice(values, 2, num_pairs), func)
    )


def _fisher_log_p(statistic: Column, tests: int) -> Column:
    """Return Fisher's combined log p-value; `statistic` sums `tests` negative log p-values."""
    series = sum(statistic**power / math.factorial(power) for power in range(tests))
    return F.least(F.log(series) - statistic, F.lit(0.0))


def _log_chi_squared_tail(statistic: Column, dof: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty transformation."""
    variance = 2 / (9 * dof)
    return let(
        (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance),
        lambda z_score: let(
            _log_two_tailed_p(z_score) - math.log(2),
            lambda log_tail: F.when(z_score >= 0, log_tail).otherwise(
                F.log1p(-F.exp(log_tail))
            ),
        ),
    )


def _log_two_tailed_p(z_score: Column) -> Column:
    """Approximate the two-tailed log p-value of a z-score (Borjesson and Sundberg, 1979)."""
    return let(
        F.abs(z_score),
        lambda z: math.log(2 / math.pi) / 2
        - z * z / 2
        - F.log(0.661 * z + 0.339 * F.sqrt(z * z + 5.51)),
    )
