"""A trigram inverted index that prefilters a regex search to candidate texts.

Based on Cox, "Regular Expression Matching with a Trigram Index" (2012). A trigram is three
consecutive bytes of the lowercased text. All row-level processing uses DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from re import _parser as regex_syntax

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.functions.parsing import literal_sql

# Identifies a text in the postings. A hash collision can only add false-positive candidates.
TEXT_KEY_SQL = "xxhash64(doc_id, text) AS text_key"

# A subexpression that matches more strings than this is not expanded into exact strings.
_MAX_EXACT_STRINGS = 32


@dataclass(frozen=True)
class Query:
    """A boolean AND or OR of trigrams and subqueries. An empty AND matches every text."""

    operator: str
    parts: tuple[Query | str, ...]

    @property
    def trigrams(self) -> set[str]:
        """All trigrams referenced by the query."""
        return set().union(
            *({p} if isinstance(p, str) else p.trigrams for p in self.parts)
        )

    def to_sql(self, predicate: Callable[[str], str]) -> str:
        """Render the query as a SQL condition, using ``predicate`` to render each trigram."""
        parts = [
            predicate(p) if isinstance(p, str) else p.to_sql(predicate)
            for p in self.parts
        ]
        return f"({f' {self.operator} '.join(parts) or 'true'})"


MATCH_ALL = Query("AND", ())


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies; ``MATCH_ALL`` if no trigram is required."""
    return _sequence_query(regex_syntax.parse(pattern))


def build_postings(docs: DataFrame) -> DataFrame:
    """Return a (``trigram``, ``text_key``) row per byte position of each text of 3 or more bytes.

    Use the postings directly, or store them deduplicated and sorted by trigram for reuse.
    """
    lowercased_df = docs.filter("octet_length(text) >= 3").selectExpr(
        TEXT_KEY_SQL, "binary(lower(text)) AS bytes"
    )
    exploded_df = lowercased_df.selectExpr(
        "*", "explode(sequence(1, length(bytes))) AS place"
    )
    return exploded_df.selectExpr(
        "string(substring(bytes, place, 3)) AS trigram", "text_key"
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``text_key`` that matches any query, with one flag per query in ``satisfies``.

    Reads only the postings of the queried trigrams and intersects them with a bitmask, one bit per
    trigram. Partial aggregation before the shuffle keeps frequent trigrams from skewing partitions.
    """
    trigrams = sorted(set().union(*(query.trigrams for query in queries)))
    trigrams_sql = ", ".join(map(literal_sql, trigrams))
    postings_df = index.filter(f"trigram IN ({trigrams_sql})").selectExpr(
        "text_key", f"int(array_position(array({trigrams_sql}), trigram)) - 1 AS bit"
    )
    masks_df = postings_df.groupBy("text_key").agg(
        *(
            F.expr(
                f"bit_or(if(bit div 64 = {word}, shiftleft(1L, bit % 64), 0L)) AS held_{word}"
            )
            for word in range(-(-len(trigrams) // 64))
        )
    )

    def has_trigram_sql(trigram: str) -> str:
        word, bit = divmod(trigrams.index(trigram), 64)
        return f"bit_get(held_{word}, {bit}) = 1"

    flags = ", ".join(query.to_sql(has_trigram_sql) for query in queries)
    return masks_df.selectExpr("text_key", f"array({flags}) AS satisfies").filter(
        "array_max(satisfies)"
    )


def _sequence_query(sequence: Iterable[tuple]) -> Query:
    """Expand the longest runs that have few exact strings, and require one string from each run."""
    clauses, run = [], {""}
    for item in sequence:
        exact_strings = _item_exact_strings(item)
        if extended_run := _concat_string_sets(run, exact_strings):
            run = extended_run
        else:
            clauses += [
                _exact_strings_query(run),
                MATCH_ALL if exact_strings else _item_query(item),
            ]
            run = exact_strings or {""}
    return _all_of([*clauses, _exact_strings_query(run)])


def _item_query(item: tuple) -> Query:
    match item:
        case regex_syntax.SUBPATTERN, (*_, body):
            return _sequence_query(body)
        case regex_syntax.BRANCH, (_, options):
            return _any_of(map(_sequence_query, options))
        case regex_syntax.MAX_REPEAT | regex_syntax.MIN_REPEAT, (
            min_n,
            _,
            body,
        ) if min_n:
            return _sequence_query(body)
    return MATCH_ALL


def _item_exact_strings(item: tuple) -> set[str] | None:
    """Return the lowercased strings an item can match, or None unless they are few and ASCII."""
    match item:
        case regex_syntax.LITERAL, code_point if code_point < 128:
            return {chr(code_point).lower()}
        case regex_syntax.AT | regex_syntax.ASSERT | regex_syntax.ASSERT_NOT, _:
            return {""}
        case regex_syntax.SUBPATTERN, (*_, body):
            return _sequence_exact_strings(body)
        case regex_syntax.IN, members:
            return _union_string_sets(map(_item_exact_strings, members))
        case regex_syntax.BRANCH, (_, options):
            return _union_string_sets(map(_sequence_exact_strings, options))
        case regex_syntax.MAX_REPEAT | regex_syntax.MIN_REPEAT, (
            min_n,
            max_n,
            body,
        ) if (
            max_n <= 8
        ):
            return _union_string_sets(
                _sequence_exact_strings([*body] * n) for n in range(min_n, max_n + 1)
            )
    return None


def _sequence_exact_strings(sequence: Iterable[tuple]) -> set[str] | None:
    exact_strings = {""}
    for item in sequence:
        exact_strings = _concat_string_sets(exact_strings, _item_exact_strings(item))
    return exact_strings


def _concat_string_sets(
    prefixes: set[str] | None, suffixes: set[str] | None
) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union_string_sets(options: Iterable[set[str] | None]) -> set[str] | None:
    options = list(options)
    return None if None in options else _concat_string_sets({""}, set().union(*options))


def _exact_strings_query(exact_strings: set[str]) -> Query:
    return _any_of(
        _all_of(text[start : start + 3] for start in range(len(text) - 2))
        for text in sorted(exact_strings)
    )


def _all_of(parts: Iterable[Query | str]) -> Query:
    return Query(
        "AND", tuple(dict.fromkeys(part for part in parts if part != MATCH_ALL))
    )


def _any_of(options: Iterable[Query]) -> Query:
    options = tuple(options)
    return MATCH_ALL if MATCH_ALL in options else Query("OR", options)
