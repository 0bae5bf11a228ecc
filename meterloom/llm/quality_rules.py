"""Rule-based quality filtering, backed by a table of per-document metrics and failure bits.

The texts are scanned once. Each rule maps to one bit of `failure_bits`, and a policy is a bitmask
over them, so evaluating another policy or an ablation needs only the small metrics table. All logic
uses built-in Spark expressions, and computing the metrics requires no shuffle.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm.expressions import bind, total

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"[.!?。！？]"
WINDOW_WORDS = 5


@dataclass(frozen=True)
class Rule:
    """A quality rule. `fails` takes the metrics struct. A bit's meaning must never change."""

    bit: int
    name: str
    fails: Callable[[Column], Column]

    @property
    def mask(self) -> int:
        return 1 << self.bit


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 10),
    Rule(1, "repeated_passages", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule(2, "many_symbols", lambda m: 100 * m.n_symbols > 20 * m.n_words),
    Rule(3, "repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule(4, "stuttering", lambda m: 100 * m.n_stutters > 30 * m.n_words),
    Rule(5, "shouting", lambda m: 100 * m.n_capitals > 60 * m.n_letters),
    Rule(6, "few_letters", lambda m: 100 * m.n_letters < 40 * m.word_chars),
    Rule(7, "short_words", lambda m: m.word_chars < 3 * m.n_words),
    Rule(8, "long_words", lambda m: m.word_chars > 12 * m.n_words),
    Rule(9, "many_digits", lambda m: 100 * m.n_digits > 20 * m.word_chars),
    Rule(10, "few_sentences", lambda m: m.n_words > 100 * (m.n_sentence_ends + 1)),
)


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document. To change a policy, add a new version."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        masks = {rule.name: rule.mask for rule in RULES}
        return sum(masks[name] for name in set(self.rules))


BASE_POLICY = Policy(1, ("too_few_words", "repeated_passages"))
STANDARD_POLICY = Policy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "repeated_lines",
        "stuttering",
        "shouting",
        "few_letters",
    ),
)
STRICT_POLICY = Policy(
    3,
    (
        *STANDARD_POLICY.rules,
        "short_words",
        "long_words",
        "many_digits",
        "few_sentences",
    ),
)


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Return `doc_id`, the metrics, `failure_bits` and `evaluated_bits` for each input row.

    Metrics cover the full text. A null text is treated as empty, so it fails `too_few_words`. Null
    ids and duplicate rows are preserved, and a metric exactly at a rule's threshold passes.
    """
    return documents.select(
        "doc_id", F.explode(F.array(measure(F.col("text")))).alias("measured")
    ).select(
        "doc_id",
        "measured.*",
        _failure_bits(F.col("measured")).alias("failure_bits"),
        F.lit(sum(rule.mask for rule in RULES)).cast("bigint").alias("evaluated_bits"),
    )


def write_quality_metrics(documents: DataFrame, path: str) -> DataFrame:
    """Write the documents' quality metrics to a new Parquet table, and return that table."""
    metrics = compute_quality_metrics(documents)
    metrics.write.parquet(path)
    return documents.sparkSession.read.schema(metrics.schema).parquet(path)


def is_rejected_by(policy: Policy) -> Column:
    """Check whether a metrics row fails the policy. Raises on rows that predate a policy rule."""
    return _policy_failure_bits(policy) != 0


def apply_policy(metrics: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add `kept` and `policy_version` to a metrics table."""
    return metrics.withColumns(
        {"kept": ~is_rejected_by(policy), "policy_version": F.lit(policy.version)}
    )


def filter_by_policy(
    documents: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all columns, without building a metrics table."""
    failure_bits = bind(_failure_bits, measure(F.col("text")))
    return documents.filter(failure_bits.bitwiseAND(policy.mask) == 0)


def compute_rule_ablations(
    metrics: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of toggling each rule in the policy. Empty input yields no rows.

    `failing` counts the documents that fail the rule. `decided` and `decided_words` count the
    documents and words that removing the rule would restore, or adding it would drop.
    `implied_bits` marks the rules that all failing documents also fail, revealing redundant rules.
    """
    failure_counts = metrics.groupBy(
        "failure_bits", _policy_failure_bits(policy).alias("rejecting")
    ).agg(F.count("*").alias("documents"), F.sum("n_words").alias("words"))
    rules = (
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.mask).alias("mask"))
        for r in RULES
    )
    mask = F.col("mask")
    fails_rule = F.col("failure_bits").bitwiseAND(mask) != 0
    is_only_failure = fails_rule & (
        F.col("rejecting").bitwiseAND(F.bitwise_not(mask)) == 0
    )
    return (
        failure_counts.select("*", F.inline(F.array(*rules)))
        .groupBy("rule", (mask.bitwiseAND(policy.mask) != 0).alias("in_policy"))
        .agg(
            F.sum(fails_rule.cast("int") * F.col("documents")).alias("failing"),
            F.sum(is_only_failure.cast("int") * F.col("documents")).alias("decided"),
            F.sum(is_only_failure.cast("int") * F.col("words")).alias("decided_words"),
            F.bit_and(F.when(fails_rule, F.col("failure_bits"))).alias("implied_bits"),
        )
    )


def measure(text: Column) -> Column:
    """Return a struct of the metrics used by the rules. Characters are counted as code points.

    Blank lines are ignored. `n_stutters` counts words that repeat the preceding word.
    """

    def build_metrics(words: Column, characters: Column, lines: Column) -> Column:
        def count_matches(pattern: str) -> Column:
            return F.regexp_count(characters, F.lit(pattern))

        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(characters),
            "n_symbols": count_matches(SYMBOL_PATTERN),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_lines": F.size(lines),
            "n_stutters": F.size(
                F.filter(words, lambda word, i: word == F.get(words, i - 1))
            ),
            "n_letters": F.length(characters) - count_matches(r"[^\p{L}\p{M}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_digits": count_matches(r"\p{Nd}"),
            "n_sentence_ends": count_matches(SENTENCE_END_PATTERN),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    def measure_words(words: Column) -> Column:
        lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
        return bind(build_metrics, words, F.array_join(words, ""), lines)

    text = F.coalesce(text, F.lit(""))
    return bind(measure_words, F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0))


def _failure_bits(measured: Column) -> Column:
    bits = (rule.fails(measured).cast("bigint") * rule.mask for rule in RULES)
    return reduce(operator.add, bits)


def _policy_failure_bits(policy: Policy) -> Column:
    all_evaluated = F.col("evaluated_bits").bitwiseAND(policy.mask) == policy.mask
    return F.when(
        all_evaluated, F.col("failure_bits").bitwiseAND(policy.mask)
    ).otherwise(
        F.raise_error(
            f"the ledger lacks a rule of policy {policy.version}; build it again"
        )
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Each n-gram is packed into a bigint (hash in the high bits, position in the low bits) because
    integers are cheap to sort. Only n-grams with equal hashes are then compared by their words.
    """

    def pack_hash_and_position(_: Column, start: Column) -> Column:
        ngram_hash = F.hash(*(words[start + offset] for offset in range(WINDOW_WORDS)))
        return F.shiftleft(ngram_hash.cast("bigint"), 32).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        ngram = F.array_join(F.slice(words, start + 1, WINDOW_WORDS), " ")
        return F.struct(ngram.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_new_words(start: Column, i: Column) -> Column:
            return F.least(start - F.get(starts, i - 1), F.lit(WINDOW_WORDS))

        return total(F.transform(starts, count_new_words))

    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0))
    )
    candidates = _find_duplicate_elements(
        F.transform(first_words, pack_hash_and_position), lambda n: F.shiftright(n, 32)
    )
    duplicates = _find_duplicate_elements(
        F.transform(candidates, unpack_ngram), lambda ngram: ngram["window"]
    )
    return bind(count_covered_words, F.sort_array(duplicates["start"]))


def _find_duplicate_elements(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """Return all elements with a duplicate key. Sorting them must make equal keys adjacent."""

    def keep_adjacent_duplicates(sorted_elements: Column) -> Column:
        return F.filter(
            sorted_elements,
            lambda element, i: (key(element) == key(F.get(sorted_elements, i - 1)))
            | (key(element) == key(F.get(sorted_elements, i + 1))),
        )

    return bind(keep_adjacent_duplicates, F.sort_array(elements))
