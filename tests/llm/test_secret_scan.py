"""Tests for secret detection and redaction. All credentials are fake."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterloom.llm import queries, randomness
from meterloom.llm.corpus import read_table
from meterloom.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

HEX = "0123456789abcdef" * 2
KEY = "".join(random.Random(1).choices(randomness.LETTERS_AND_DIGITS, k=40))
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def known_spans(text: str | None, whole_matches: bool = False) -> list[tuple]:
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in REFERENCE_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_secret_spans(spark, texts) -> list[list]:
    return [
        row.spans
        for row in scan_secrets(make_documents_df(spark, enumerate(texts))).collect()
    ]


def test_known_secret_formats_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        "Token",
        "API_KEY",
        "paſsword",
        "secret",
        "=",
        "=",
        ": ",
        '"',
        " ",
        "😀",
        "é",
        "\n",
    ]
    fragments += ["AKIA", "ABCD1234", "ABC", "abcdefg", HEX[:16], HEX[:15]]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 120))) for _ in range(400)]
    texts += [text for _, text in EDGE_CASE_ROWS] + [
        "token=token = abcdefghij",
        f"é token={HEX} " * 3000,
    ]
    actual = [
        [span for span in spans if span.kind != "random"]
        for spans in collect_secret_spans(spark, texts)
    ]
    assert actual == list(map(known_spans, texts))


@pytest.mark.parametrize(
    "encoding", randomness.ENCODINGS, ids=lambda encoding: encoding.name
)
def test_random_tokens_have_standard_normal_scores_and_are_detected(spark, encoding):
    rng = random.Random(1)
    tokens = ["".join(rng.choices(encoding.alphabet, k=64)) for _ in range(300)]
    results_df = make_documents_df(spark, enumerate(tokens)).select(
        randomness.run_randomness_tests(F.col("text"))
    )
    results = [result for (result,) in results_df.collect()]
    assert np.mean([result.encoding == encoding.name for result in results]) > 0.8
    for scores in (
        [result.runs for result in results],
        [result.serial for result in results],
    ):
        assert abs(np.mean(scores)) < 0.2 and 0.85 < np.std(scores) < 1.15
    assert np.mean([result.p_value < 0.05 for result in results]) > 0.93


def test_long_non_secret_tokens_are_not_flagged(spark):
    non_secrets = [
        "Donaudampfschifffahrtsgesellschaft",
        "INTERNATIONALISIERUNGSSTRATEGIE",
        "AbstractSingletonProxyFactoryBean",
        "maximum_number_of_open_connections",
        "example.org/news/2026/how-to-save-energy-at-home",
        "31415926535897932384626433",
        "aB" * 20,
        "-" * 40,
    ]
    assert collect_secret_spans(spark, non_secrets) == [[]] * len(non_secrets)


def test_random_token_is_reported_unless_covered_by_known_pattern(spark):
    actual = collect_secret_spans(spark, [f"😀 {KEY}.", f"secret: {KEY}"])
    assert actual == [[("random", 2, 42)], [("assign", 8, 48)]]


@pytest.mark.parametrize(
    "tested, found",
    [
        ([(0.04, 30)], [0.04]),
        ([(0.04, 30), (0.9, 30)], []),
        ([(0.04, 30), (0.03, 30)], [0.04, 0.03]),
        ([(0.03, 400), (0.9, 20)], [0.03]),
        ([(0.02, 20), (0.9, 400)], []),
        ([], []),
    ],
)
def test_fdr_filter_depends_on_other_candidates_and_token_length(spark, tested, found):
    candidates_df = spark.createDataFrame(
        [(tested,)], "tested array<struct<p_value double, length int>>"
    )
    assert (
        candidates_df.select(
            randomness.filter_by_fdr(F.col("tested"), 0.05)["p_value"]
        ).first()[0]
        == found
    )


def test_redaction(spark):
    cases = {
        None: None,
        "": "",
        generate_text(1, 50): generate_text(1, 50),
        HEX: "#",
        f'😀 token = "{HEX}" é {KEY}\ufeffend': '😀 token = "#" é #\ufeffend',
        f"{HEX}AKIA{'Q' * 12}!": "#!",
        f"é passwd={HEX} " * 2000: "é passwd=# " * 2000,
    }
    redacted = (
        make_documents_df(spark, enumerate(cases))
        .select(redact_secrets("text", "#"))
        .collect()
    )
    assert [text for (text,) in redacted] == list(cases.values())


def test_returns_one_result_per_input_row(spark):
    actual = scan_secrets(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    assert actual == [(doc_id, []) for doc_id, _ in EDGE_CASE_ROWS]
    assert scan_secrets(make_documents_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference_without_python_udfs_or_shuffles(
    spark, exports
):
    texts = dict(
        read_table(spark, exports, "documents").select("doc_id", "text").collect()
    )
    result_df = queries.secret_spans(spark, exports)
    for row in result_df.collect():
        spans = known_spans(texts.pop(row.doc_id), whole_matches=True)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert row[1:] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
            serialized_spans,
        )
    assert not texts
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_digest_uses_assignment_spans_starting_at_keyword(spark, tmp_path):
    # Combine fake credentials and random fragments into deliberately malformed text.
    rng = random.Random(2)
    fragments = [
        "Token",
        "to\u212aen",
        "apikey",
        "passwd",
        "=",
        "=",
        " : ",
        "'",
        "\t",
        "\r\n",
        "\0",
    ]
    fragments += [
        "😀",
        "e\u0301",
        "\ufeff",
        "İ",
        "AKIA",
        "ABCD1234",
        "abcdefg",
        HEX[:16],
    ]
    texts = [f'😀 secret = "{HEX}" token=short', None, ""]
    texts += ["".join(rng.choices(fragments, k=200)) for _ in range(200)]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = sorted(queries.secret_spans(spark, str(tmp_path)).collect())
    assert rows[0].spans == "assign:2:44,hex:12:44"
    for row, text in zip(rows, texts, strict=True):
        spans = known_spans(text, whole_matches=True)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_PATTERNS
        ]
        assert row[1:5] == (
            *counts,
            hashlib.sha256(serialized_spans.encode()).hexdigest(),
        )
