"""Detect and redact credentials using built-in Spark expressions, without a shuffle.

Three regexes match known credential formats. Other long tokens go through the `randomness` tests
and are reported as `random` if significant under per-document false discovery rate (FDR) control.
Offsets are zero-based code point indices, and end offsets are exclusive.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterloom.llm import randomness
from meterloom.llm.expressions import bind, prefix_scan


@dataclass(frozen=True)
class SecretPattern:
    """A regex for one kind of secret. `group` captures the span and must end where the match ends.

    Matches are leftmost and non-overlapping. Matches whose captured group is shorter than
    `shortest` are then filtered out.
    """

    kind: str
    pattern: str
    group: int = 0
    shortest: int = 1


KNOWN_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        shortest=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)
LONG_TOKEN_PATTERN = SecretPattern("random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
SECRET_KINDS = tuple(rule.kind for rule in (*KNOWN_PATTERNS, LONG_TOKEN_PATTERN))

FALSE_DISCOVERY_RATE = 0.05
REDACTION_MARKER = "[SECRET]"

# Spark's UTF-32 decoder reads a byte-order mark and would mistake a text's leading U+FEFF for one.
UTF32_BOM = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def scan_secrets(
    documents: DataFrame,
    fdr: float = FALSE_DISCOVERY_RATE,
    *,
    whole_matches: bool = False,
) -> DataFrame:
    """Return `doc_id` and the secret `spans` for each input row, including duplicates and null ids.

    Each span has `kind`, `start` and `end`. Spans are sorted by start, then in `SECRET_KINDS`
    order. Known-pattern matches may overlap; a random token contained in one is not reported
    again. Each text is scanned independently and in full. Null or empty texts have no spans.

    An assignment's span covers only its value. With `whole_matches`, it starts at the keyword.
    """
    spans = find_spans("text", fdr, whole_matches=whole_matches)
    return documents.select("doc_id", F.explode(F.array(spans)).alias("spans"))


def redact_secrets(
    text: Column | str,
    marker: str = REDACTION_MARKER,
    fdr: float = FALSE_DISCOVERY_RATE,
) -> Column:
    """Replace each group of overlapping or adjacent secret spans with a single marker.

    Null texts and texts without spans are returned unchanged.
    """

    def replace_spans(spans: Column, max_ends: Column, utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            chunk = F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(UTF32_BOM), chunk), "UTF-32")

        def get_gap_before(start: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when((i == 0) | (prev_end < start), slice_text(prev_end, start))

        tail = slice_text(
            F.element_at(max_ends, -1), F.shiftright(F.length(utf32_bytes), 2)
        )
        return F.array_join(
            F.array_append(F.transform(spans["start"], get_gap_before), tail), marker
        )

    def redact(spans: Column) -> Column:
        # UTF-32 is fixed-width, which avoids rescanning the text from the start for each span.
        utf32_bytes = F.encode(F.make_valid_utf8(text), "UTF-32")
        redacted = bind(
            replace_spans, spans, prefix_scan(spans["end"], F.greatest), utf32_bytes
        )
        return F.when(F.size(spans) > 0, redacted)

    return F.coalesce(bind(redact, find_spans(text, fdr)), text)


def find_spans(
    text: Column | str,
    fdr: float = FALSE_DISCOVERY_RATE,
    *,
    whole_matches: bool = False,
) -> Column:
    """Return the secret spans in a text, as described in `scan_secrets`."""
    text = F.coalesce(text, F.lit(""))
    match_arrays = [_find_matches(text, rule) for rule in KNOWN_PATTERNS]
    match_arrays.append(
        randomness.filter_by_fdr(
            _with_p_values(_find_matches(text, LONG_TOKEN_PATTERN)), fdr
        )
    )
    length_field = "match_length" if whole_matches else "length"
    ranked_spans = (
        _to_ranked_spans(matches, rank, length_field)
        for rank, matches in enumerate(match_arrays)
    )

    def deduplicate_spans(spans: Column, max_ends: Column) -> Column:
        def should_keep(span: Column, i: Column) -> Column:
            return (
                (span["rank"] < len(KNOWN_PATTERNS))
                | (i == 0)
                | (F.get(max_ends, i - 1) < span.end)
            )

        def to_output_span(span: Column) -> Column:
            kind = F.lit(list(SECRET_KINDS))[span["rank"]]
            return F.struct(
                kind.alias("kind"), span.start.alias("start"), span.end.alias("end")
            )

        return F.transform(F.filter(spans, should_keep), to_output_span)

    return bind(
        lambda spans: bind(
            deduplicate_spans, spans, prefix_scan(spans["end"], F.greatest)
        ),
        F.sort_array(F.concat(*ranked_spans)),
    )


def _find_matches(text: Column, rule: SecretPattern) -> Column:
    """Return the rule's matches as structs of `token`, token `length`, `match_length` and `end`.

    Spark does not return match offsets, so they are computed as a cumulative sum of the lengths
    of the matches and the gaps between them.
    """

    def to_match_struct(match: Column, end: Column) -> Column:
        token = (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )
        lengths = (
            F.length(token).alias("length"),
            F.length(match).alias("match_length"),
        )
        return F.struct(token.alias("token"), *lengths, end.alias("end"))

    def locate_matches(full_matches: Column) -> Column:
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(full_matches))
        deltas = F.zip_with(
            gaps, full_matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        match_structs = F.zip_with(
            full_matches, prefix_scan(deltas, operator.add), to_match_struct
        )
        valid_matches = F.filter(
            match_structs, lambda match: match["length"] >= rule.shortest
        )
        return F.when(F.size(full_matches) > 0, valid_matches).otherwise(F.array())

    return bind(locate_matches, F.regexp_extract_all(text, F.lit(rule.pattern), 0))


def _with_p_values(matches: Column) -> Column:
    """Add a `p_value` to each match, dropping matches without a recognised encoding.

    Tokens matching a known pattern are excluded: they are already reported and would only make
    the significance threshold stricter for the rest.
    """
    known_regex = "|".join(rule.pattern for rule in KNOWN_PATTERNS if not rule.group)
    candidates = F.filter(
        matches, lambda match: ~match["token"].rlike(rf"\A(?:{known_regex})\z")
    )
    scored_matches = F.transform(
        candidates,
        lambda m: m.withField(
            "p_value", randomness.run_randomness_tests(m["token"])["p_value"]
        ),
    )
    return F.filter(scored_matches, lambda match: match["p_value"].isNotNull())


def _to_ranked_spans(matches: Column, rank: int, length_field: str) -> Column:
    return F.transform(
        matches,
        lambda m: F.struct(
            (m.end - m[length_field]).alias("start"),
            F.lit(rank).alias("rank"),
            m.end.alias("end"),
        ),
    )
