"""Statistical tests that distinguish random strings from words and identifiers.

A string's encoding is inferred from its characters, and three statistics are computed on its
symbol values: chi-squared uniformity, a runs test around the alphabet's midpoint, and serial
correlation. For a random string, the combined statistic follows a chi-squared distribution at
any length. For ordinary text, it grows with length and follows a non-central one.
"""

import math
import re
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# (name, pattern, alphabet) for each encoding. The first match is used.
# Single-case letters are not treated as a separate encoding, because ordinary words would match.
ENCODINGS = (
    ("hex", r"(?=.*\d)[0-9a-f]+", digits + "abcdef"),
    ("hex", r"(?=.*\d)[0-9A-F]+", digits + "ABCDEF"),
    ("base32", r"(?=.*\d)[2-7A-Z]+", "234567" + ascii_uppercase),
    ("base32", r"(?=.*\d)[2-7a-z]+", "234567" + ascii_lowercase),
    ("base36", r"(?=.*\d)[0-9A-Z]+", digits + ascii_uppercase),
    ("base36", r"(?=.*\d)[0-9a-z]+", digits + ascii_lowercase),
    ("base52", r"[A-Za-z]+", ascii_letters),
    ("base62", r"[0-9A-Za-z]+", digits + ascii_letters),
    ("base64", r"[+/0-9A-Za-z]+", "+/" + digits + ascii_letters),
    ("base64url", r"[-_0-9A-Za-z]+", "-_" + digits + ascii_letters),
)

# Minimum amount that ordinary text adds to the combined statistic per character. Equivalent to
# using only half of the alphabet.
ORDINARY_EXCESS = 1.0

_EXPECTED_PER_CELL = 4


class RandomnessResult(NamedTuple):
    """P-values for ordinary text being this uniform, and a random string this non-uniform."""

    encoding: str
    p_ordinary: float
    p_random: float


def run_randomness_tests(token: str) -> RandomnessResult | None:
    """Test a token for randomness. Return None if it is all digits or matches no encoding."""
    matches = (encoding for encoding in ENCODINGS if re.fullmatch(encoding[1], token))
    if token.isdigit() or (first_match := next(matches, None)) is None:
        return None
    name, _, alphabet = first_match
    translation_table = bytes.maketrans(alphabet.encode(), bytes(range(len(alphabet))))
    values = np.frombuffer(
        token.encode().translate(translation_table), np.uint8
    ).astype(np.int64)
    chi_squared, dof = chi_squared_uniformity(values, len(alphabet))
    statistic = (
        chi_squared
        + runs_z_score(values, len(alphabet)) ** 2
        + serial_correlation_z_score(values) ** 2
    )
    return RandomnessResult(
        name,
        chi_squared_cdf(statistic, dof + 2, ORDINARY_EXCESS * len(token)),
        1 - chi_squared_cdf(statistic, dof + 2),
    )


def chi_squared_uniformity(values: np.ndarray, alphabet_size: int) -> tuple[float, int]:
    """Return Pearson's statistic and degrees of freedom, binning adjacent symbols in short strings."""
    num_bins = min(alphabet_size, max(2, len(values) // _EXPECTED_PER_CELL))
    observed = np.bincount(values * num_bins // alphabet_size, minlength=num_bins)
    expected = np.bincount(np.arange(alphabet_size) * num_bins // alphabet_size) * (
        len(values) / alphabet_size
    )
    return float(((observed - expected) ** 2 / expected).sum()), num_bins - 1


def runs_z_score(values: np.ndarray, alphabet_size: int) -> float:
    """Return the z-score of the number of runs in the lower and upper halves of the alphabet."""
    in_upper_half = 2 * values >= alphabet_size
    num_pairs = len(values) - 1
    return (
        2 * np.count_nonzero(in_upper_half[1:] != in_upper_half[:-1]) - num_pairs
    ) / math.sqrt(num_pairs)


def serial_correlation_z_score(values: np.ndarray) -> float:
    """Return the z-score of the lag-1 autocorrelation."""
    centred = values - values.sum() / len(values)
    sum_of_squares = centred @ centred
    correlation = centred[1:] @ centred[:-1] / sum_of_squares if sum_of_squares else 1.0
    return float(correlation + 1 / len(values)) * math.sqrt(len(values))


def chi_squared_cdf(x: float, dof: int, noncentrality: float = 0.0) -> float:
    """Approximate the non-central chi-squared CDF using Sankaran's method (1959)."""
    mean = dof + noncentrality
    half_variance = dof + 2 * noncentrality
    h = 1 - 2 / 3 * mean * (dof + 3 * noncentrality) / half_variance**2
    p = half_variance / mean**2
    m = (h - 1) * (1 - 3 * h)
    centre = 1 + h * p * (h - 1 - (2 - h) * m * p / 2)
    z = ((x / mean) ** h - centre) / (h * math.sqrt(2 * p) * (1 + m * p / 2))
    return math.erfc(-z / math.sqrt(2)) / 2
