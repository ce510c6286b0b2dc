"""Detect and redact credentials in text, using only built-in DataFrame functions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.functions.parsing import literal_sql
from trapcast.llm import trigram_index
from trapcast.operators.joins import measured_join
from trapcast.runtime import with_pushdown_barrier, materialize


@dataclass(frozen=True)
class Rule:
    """A regex that detects one kind of secret.

    The pattern must behave the same in Java and Python and must not match the empty string.
    Matches are leftmost and non-overlapping. Those whose ``group`` is shorter than ``min_length``
    characters are then dropped. The reported span covers the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def __post_init__(self) -> None:
        if re.search(self.pattern, ""):
            raise ValueError(f"the rule {self.kind} matches the empty text")


# Assignments to credential-like names, AWS access key IDs, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Documented formats of common credentials.
DEFAULT_RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]+"),
    Rule("url_login", r"://[^\s:@/]+:[^\s:@/]{3,}@"),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add a ``secrets`` array of (``kind``, ``start``, ``end``) spans, sorted by start, then rule.

    Offsets are zero-based code point positions with an exclusive end. Spans of different kinds may
    overlap, and null or empty texts have none. Returns one row per input row regardless of id or
    text length, and overwrites any existing ``secrets`` column.

    A rule runs only on texts that contain its required trigrams, or on all texts if it has none.
    ``index`` can be the precomputed output of :func:`~trapcast.llm.trigram_index.build_postings`
    for the same documents.
    """
    queries = {rule: trigram_index.trigram_query(rule.pattern) for rule in rules}
    indexed = [rule for rule in rules if queries[rule] != trigram_index.MATCH_ALL]
    df = docs.drop("secrets").selectExpr(
        "struct(*) AS document", trigram_index.TEXT_KEY_SQL
    )
    if indexed:
        index = trigram_index.build_postings(docs) if index is None else index
        candidates = materialize(
            trigram_index.find_candidates(index, [queries[r] for r in indexed])
        )
        df = measured_join(df, candidates, ["text_key"])
    df = df.selectExpr("*", "document.text AS text")

    def prefilter_text(rule: Rule) -> str:
        is_candidate = (
            f"satisfies[{indexed.index(rule)}]" if rule in indexed else "true"
        )
        return f"if({is_candidate}, text, NULL)"

    spans = ", ".join(
        _spans_sql(prefilter_text(rule), rule, i) for i, rule in enumerate(rules)
    )
    secrets = f"transform(sort_array(concat({spans})), span -> span.secret) AS secrets"
    return with_pushdown_barrier(df, secrets).select("document.*", "secrets")


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask each :func:`find_secrets` span in ``text``, merging overlapping spans into one mask.

    All rows and other columns are preserved. Null texts and texts without secrets are unchanged.
    """
    scanned = find_secrets(
        docs.selectExpr("struct(*) AS original", "doc_id", "text"), rules
    )

    # UTF-32 is fixed-width, so slicing needs no scan from the start of the text. The decoder strips
    # a leading byte-order mark, so prepend one to each slice to keep its content intact.
    def slice_sql(start: str, end: str) -> str:
        byte_slice = f"substring(points, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    max_ends = _prefix_scan_sql("array_prepend(secrets.end, 0)", "greatest({}, {})")
    masked = f"concat({slice_sql('covered[i]', 'span.start')}, {literal_sql(mask)})"
    rebuilt = f"""concat(
        array_join(transform(secrets, (span, i) -> if(span.start < covered[i], '', {masked})), ''),
        {slice_sql("element_at(covered, -1)", "int(length(points) / 4)")}
    )"""
    redacted = _let_sql(
        rebuilt, points="encode(make_valid_utf8(text), 'UTF-32')", covered=max_ends
    )
    text = F.expr(f"if(size(secrets) = 0, text, {redacted})")
    return scanned.select(
        F.col("original").withField("text", text).alias("row")
    ).select("row.*")


def _spans_sql(text: str, rule: Rule, rule_idx: int) -> str:
    """Build SQL for match spans, summing gap and match lengths as Spark gives no match offsets."""
    pattern = literal_sql(rule.pattern)
    gaps = f"slice(split({text}, {pattern}), 1, size(hits))"
    deltas = f"zip_with({gaps}, hits, (gap, hit) -> length(gap) + length(hit))"
    ends = _prefix_scan_sql(deltas, "{} + {}")
    start = "stop - length(hits[i])"
    secret = (
        f"named_struct('kind', {literal_sql(rule.kind)}, 'start', {start}, 'end', stop)"
    )
    sortable = f"struct({start} AS at, {rule_idx} AS rule, {secret} AS secret)"
    spans = f"transform({ends}, (stop, i) -> {sortable})"
    valid_spans = _let_sql(
        f"filter({spans}, (span, i) -> length(tested[i]) >= {rule.min_length})",
        tested=f"regexp_extract_all({text}, {pattern}, {rule.group})",
    )
    return _let_sql(
        f"if(size(hits) > 0, {valid_spans}, array())",
        hits=f"regexp_extract_all({text}, {pattern}, 0)",
    )


def _prefix_scan_sql(values: str, combine: str) -> str:
    """Build SQL for an inclusive prefix scan of a non-empty array (Hillis-Steele, O(n log n))."""
    combined = combine.format("total", "totals[k - shiftleft(1, power)]")
    step = f"transform(totals, (total, k) -> if(k < shiftleft(1, power), total, {combined}))"
    powers = "sequence(0, int(log2(size(items))))"
    return _let_sql(
        f"aggregate({powers}, items, (totals, power) -> {step})", items=values
    )


def _let_sql(body: str, **bindings: str) -> str:
    """Bind expressions to names in ``body`` so Spark does not recompute them per array element."""
    for name, value in bindings.items():
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
