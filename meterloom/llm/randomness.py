"""Statistical randomness tests for short strings, implemented as built-in Spark expressions.

A token's encoding is inferred from its characters. Three statistics, each approximately standard
normal for a random string over that alphabet, are then squared and summed: chi-squared uniformity,
runs above and below the alphabet's midpoint, and lag-one serial correlation.

These tests have little power on their own, since any short string passes. The null hypothesis is
therefore reversed: the token is ordinary text. Under it, the sum grows in proportion to the length,
and the p-value is the probability of ordinary text scoring as low as the token did. Only a token
that is both long and uniformly distributed gets a small p-value.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterloom.llm.expressions import bind, total

RANDOMNESS_TESTS = ("uniformity", "runs", "serial")


@dataclass(frozen=True)
class Encoding:
    """`structure` is the assumed minimum that each character of ordinary text adds to the sum."""

    name: str
    pattern: str
    alphabet: str
    structure: float


LETTERS_AND_DIGITS = digits + ascii_uppercase + ascii_lowercase

# The first match determines a token's encoding. Single-case letters without a digit are treated as
# a word and tested against the mixed-case alphabet, where they are clearly non-random. Words cover
# most of a single-case alphabet, so those encodings assume a lower `structure`.
ENCODINGS = (
    Encoding("hex", "[0-9a-f]+", digits + "abcdef", 0.5),
    Encoding("hex", "[0-9A-F]+", digits + "ABCDEF", 0.5),
    Encoding("base32", "(?=.*[2-7])[2-7A-Z]+", "234567" + ascii_uppercase, 0.3),
    Encoding("base36", "(?=.*[0-9])[0-9A-Z]+", digits + ascii_uppercase, 0.3),
    Encoding("base36", "(?=.*[0-9])[0-9a-z]+", digits + ascii_lowercase, 0.3),
    Encoding("base62", "[0-9A-Za-z]+", LETTERS_AND_DIGITS, 0.55),
    Encoding("base64", "[0-9A-Za-z+/]+", "+/" + LETTERS_AND_DIGITS, 0.55),
    Encoding("base64url", "[0-9A-Za-z_-]+", "-_" + LETTERS_AND_DIGITS, 0.55),
)


def infer_encoding(token: Column) -> Column:
    """Return a struct of `name`, `alphabet` and `structure`; null for numbers or if none match."""
    candidates = (
        F.when(
            token.rlike(rf"\A{encoding.pattern}\z"),
            F.struct(
                F.lit(encoding.name).alias("name"),
                F.lit(encoding.alphabet).alias("alphabet"),
                F.lit(encoding.structure).alias("structure"),
            ),
        )
        for encoding in ENCODINGS
    )
    return F.when(token.rlike("[A-Za-z]"), F.coalesce(*candidates))


def run_randomness_tests(token: Column) -> Column:
    """Return a struct of `encoding`, the three statistics and `p_value` for a token of two or more
    characters, or null if no encoding matches.
    """

    def score_token(token: Column, encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        length = F.length(token)

        def combine_scores(*scores: Column) -> Column:
            # The square root of a non-central chi-squared variable is near normal with variance 1.
            expected = F.sqrt(
                length * encoding["structure"] + len(RANDOMNESS_TESTS) - 1
            )
            observed = F.sqrt(sum(score * score for score in scores))
            return F.struct(
                encoding["name"].alias("encoding"),
                *(score.alias(name) for name, score in zip(RANDOMNESS_TESTS, scores)),
                _normal_cdf(observed - expected).alias("p_value"),
            )

        def compute_scores(symbols: Column) -> Column:
            return bind(
                combine_scores,
                _uniformity_score(token, alphabet),
                _runs_score(symbols),
                _serial_correlation_score(symbols, alphabet),
            )

        midpoint = (F.length(alphabet) + 1) / 2
        symbols = F.transform(
            F.split(token, ""), lambda char: F.instr(alphabet, char) - midpoint
        )
        return F.when(encoding.isNotNull(), bind(compute_scores, symbols))

    return bind(lambda token: bind(score_token, token, infer_encoding(token)), token)


def filter_by_fdr(candidates: Column, fdr: float) -> Column:
    """Return the `candidates` (structs with `p_value` and `length`) that are classified as random.

    Uses the weighted Benjamini-Hochberg procedure (Genovese et al., Biometrika 2006), which
    controls the false discovery rate at `fdr`. Each token is weighted by the logarithm of its
    length, because long tokens are more likely to be secret keys.
    """

    def select_significant(candidates: Column, total_weight: Column) -> Column:
        def required_rank(token: Column) -> Column:
            return token["p_value"] * total_weight / (F.log(token["length"]) * fdr)

        ranks = F.sort_array(F.transform(candidates, required_rank))
        cutoff = F.array_max(F.filter(ranks, lambda rank, i: rank <= i + 1))
        return bind(
            lambda cutoff: F.filter(
                candidates, lambda token: required_rank(token) <= cutoff
            ),
            cutoff,
        )

    def weight_and_select(candidates: Column) -> Column:
        return bind(
            select_significant,
            candidates,
            total(F.transform(candidates["length"], lambda n: F.log(n))),
        )

    return bind(weight_and_select, candidates)


def _uniformity_score(token: Column, alphabet: Column) -> Column:
    """Return the Wilson-Hilferty z-score of Pearson's chi-squared. Uniform tokens score 0."""
    length = F.length(token)
    alphabet_size = F.length(alphabet)
    squared_counts = F.transform(
        F.split(alphabet, ""),
        lambda char: F.pow(length - F.length(F.replace(token, char)), 2),
    )
    chi_squared = total(squared_counts) * alphabet_size / length - length
    variance = 2 / (9 * (alphabet_size - 1))
    score = (F.cbrt(chi_squared / (alphabet_size - 1)) - 1 + variance) / F.sqrt(
        variance
    )
    return F.greatest(score, F.lit(0.0))


def _runs_score(symbols: Column) -> Column:
    """Return the runs test z-score. A random symbol starts a new run with probability 0.5."""
    num_pairs = F.size(symbols) - 1
    sign_changes = F.size(
        F.filter(_adjacent_products(symbols), lambda product: product < 0)
    )
    return (2 * sign_changes - num_pairs) / F.sqrt(num_pairs)


def _serial_correlation_score(symbols: Column, alphabet: Column) -> Column:
    variance = (F.pow(F.length(alphabet), 2) - 1) / 12
    return total(_adjacent_products(symbols)) / variance / F.sqrt(F.size(symbols) - 1)


def _adjacent_products(symbols: Column) -> Column:
    next_symbols = F.slice(symbols, 2, F.size(symbols))
    return F.transform(next_symbols, lambda symbol, i: symbol * symbols[i])


def _normal_cdf(score: Column) -> Column:
    """Approximate the standard normal CDF with the logistic fit of Bowling et al. (2009)."""
    return 1 / (1 + F.exp(-1.5976 * score - 0.07056 * F.pow(score, 3)))
