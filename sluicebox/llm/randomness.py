"""Statistical randomness tests for short strings, implemented as Column expressions.

A string is tested against the narrowest common encoding that matches it. The null hypothesis is that its
characters were drawn independently and uniformly from that encoding's alphabet, so a generated key gets a
p-value anywhere between 0 and 1, while a word, an identifier or a placeholder gets one close to 0.
"""

import math
import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    cbrt,
    coalesce,
    exp,
    greatest,
    instr,
    least,
    lit,
    log,
    log1p,
    regexp_replace,
    signum,
    split,
    sqrt,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from sluicebox.llm.spans import let, total

_DIGITS = string.digits
_UPPER = string.ascii_uppercase
_LOWER = string.ascii_lowercase

# (name, pattern, alphabet) for each encoding; the first match wins. Single-case strings without digits are far
# more likely to be words than keys, so they fall through to the mixed-case encodings.
_ENCODINGS = (
    ("decimal", "[0-9]+", _DIGITS),
    ("hex", "[0-9a-f]+", _DIGITS + _LOWER[:6]),
    ("upper hex", "[0-9A-F]+", _DIGITS + _UPPER[:6]),
    ("base32", "(?=.*[2-7])[2-7A-Z]+", "234567" + _UPPER),
    ("base36", "(?=.*[0-9])[0-9a-z]+", _DIGITS + _LOWER),
    ("upper base36", "(?=.*[0-9])[0-9A-Z]+", _DIGITS + _UPPER),
    ("base62", "[0-9A-Za-z]+", _DIGITS + _UPPER + _LOWER),
    ("base64", ".*", "+/" + _DIGITS + _UPPER + _LOWER),
)
_CHARACTER_CLASSES = ("+/", _DIGITS, _UPPER, _LOWER)


def run_randomness_tests(token: Column) -> Column:
    """Run the randomness tests on a string of two or more characters from ``[A-Za-z0-9+/_-]``.

    Returns a struct with the detected ``encoding``, the natural log of each test's p-value, and the combined log
    p-value as ``log_p``. The tests are chi-squared over the alphabet (``symbols``) and its character ``classes``,
    a ``runs`` test on the lower and upper halves of the alphabet, and the lag-1 ``serial`` correlation.
    """

    def run_tests(normalized_token: Column, encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        # Standardize each symbol's alphabet index to mean 0 and variance 1 under the null hypothesis.
        mean = encoding["middle"]
        stddev = encoding["deviation"]
        z_scores = transform(
            split(normalized_token, ""),
            lambda symbol: (instr(alphabet, symbol) - mean) / stddev,
        )
        return let(
            z_scores,
            lambda values: struct(
                encoding["name"].alias("encoding"),
                _symbol_uniformity_test(values, F.length(alphabet)).alias("symbols"),
                _class_uniformity_test(
                    normalized_token, encoding["class_shares"]
                ).alias("classes"),
                _runs_test(values).alias("runs"),
                _serial_correlation_test(values).alias("serial"),
            ),
        )

    # Normalize URL-safe base64, which differs from standard base64 in only two symbols.
    results = let(
        translate(token, "-_", "+/"),
        lambda text: let(_detect_encoding(text), lambda enc: run_tests(text, enc)),
    )
    return let(
        results, lambda tests: tests.withField("log_p", _combine_log_p_values(tests))
    )


def _detect_encoding(token: Column) -> Column:
    def build_struct(name: str, alphabet: str) -> Column:
        size = len(alphabet)
        class_probs = [
            sum(symbol in char_class for symbol in alphabet) / size
            for char_class in _CHARACTER_CLASSES
        ]
        metadata = {
            "name": name,
            "alphabet": alphabet,
            "middle": (size + 1) / 2,
            "deviation": math.sqrt((size**2 - 1) / 12),
            "class_shares": class_probs,
        }
        return struct(*(lit(value).alias(field) for field, value in metadata.items()))

    return coalesce(
        *(
            when(token.rlike(f"^{pattern}$"), build_struct(name, alphabet))
            for name, pattern, alphabet in _ENCODINGS
        )
    )


def _symbol_uniformity_test(values: Column, alphabet_size: Column) -> Column:
    def squared_count(symbol: Column) -> Column:
        return F.pow(F.size(values) - F.size(array_remove(values, symbol)), 2)

    sum_of_squares = total(transform(array_distinct(values), squared_count))
    length = F.size(values)
    return _log_chi_squared_tail(
        alphabet_size * sum_of_squares / length - length, alphabet_size - 1
    )


def _class_uniformity_test(token: Column, class_probs: Column) -> Column:
    length = F.length(token)
    counts = array(
        *(
            F.length(regexp_replace(token, f"[^{char_class}]+", ""))
            for char_class in _CHARACTER_CLASSES
        )
    )
    terms = zip_with(
        counts,
        class_probs,
        lambda count, p: when(p > 0, F.pow(count, 2) / p).otherwise(0.0),
    )
    degrees_of_freedom = greatest(F.size(array_remove(class_probs, 0.0)) - 1, lit(1))
    return _log_chi_squared_tail(total(terms) / length - length, degrees_of_freedom)


def _neighbour_products(values: Column) -> Column:
    n_pairs = F.size(values) - 1
    return zip_with(
        F.slice(values, 1, n_pairs),
        F.slice(values, 2, n_pairs),
        lambda left, right: left * right,
    )


def _runs_test(values: Column) -> Column:
    """Return the log p-value of the runs test.

    Under the null hypothesis, each adjacent pair starts a new run with probability 0.5. Subtracting 1 from the
    statistic is a continuity correction.
    """
    statistic = F.abs(
        total(transform(_neighbour_products(values), lambda product: signum(product)))
    )
    return _log_normal_two_sided_tail(
        greatest(statistic - 1, lit(0.0)) / sqrt(F.size(values) - 1)
    )


def _serial_correlation_test(values: Column) -> Column:
    return _log_normal_two_sided_tail(
        F.abs(total(_neighbour_products(values))) / sqrt(F.size(values) - 1)
    )


def _combine_log_p_values(tests: Column) -> Column:
    """Combine log p-values using Fisher's method with Brown's correction.

    The four tests are correlated enough to count as three independent tests.
    """
    statistic = -0.75 * (
        tests["symbols"] + tests["classes"] + tests["runs"] + tests["serial"]
    )
    return let(statistic, lambda x: log(1 + x + x * x / 2) - x)


def _log_chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Approximate the chi-squared log survival function with the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _log_normal_upper_tail(
        (cbrt(statistic / degrees_of_freedom) - 1 + variance) / sqrt(variance)
    )


def _log_normal_two_sided_tail(z: Column) -> Column:
    return least(math.log(2) + _log_normal_upper_tail(z), lit(0.0))


def _log_normal_upper_tail(z: Column) -> Column:
    """Compute the normal log survival function with the Borjesson-Sundberg approximation, which never underflows."""

    def log_survival(value: Column) -> Column:
        scale = (0.661 * F.abs(value) + 0.339 * sqrt(value * value + 5.51)) * math.sqrt(
            2 * math.pi
        )
        log_tail = -value * value / 2 - log(scale)
        return when(value >= 0, log_tail).otherwise(log1p(-exp(log_tail)))

    return let(z, log_survival)
