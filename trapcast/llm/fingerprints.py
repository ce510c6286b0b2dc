"""I-Match fingerprints with randomised lexicons, using only built-in DataFrame functions.

Very common terms carry little information and very rare ones are often typos, so a signature is
computed from a text's mid-frequency terms (Chowdhury et al., 2002). Changing one term changes that
signature, but not the signatures of random lexicon subsets that exclude it (Kolcz et al., 2004).

A term is a lower-cased run of letters, marks and digits.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trapcast.llm.copies import distinct_rows
from trapcast.operators.joins import measured_join
from trapcast.runtime import materialize

# Never an empty array: a text without terms yields the empty string, which is in no lexicon.
# Listing a-z first avoids a Unicode category lookup for most characters.
_TERMS_SQL = (
    r"array_distinct(split(lower(coalesce(text, '')), r'[^a-z\p{L}\p{M}\p{N}]+'))"
)

_SEPARATOR = "-"
_MAX_SUBSETS = 32


@dataclass(frozen=True)
class IMatchConfig:
    """The lexicon's IDF range and the sampling fraction of each lexicon subset.

    IDF is ln(distinct texts / document frequency). The default ``min_idf`` is low enough to include
    the terms of near-duplicates that make up half of the corpus. Large subsets distinguish
    near-duplicates from exact ones, while small subsets occasionally match even after heavy edits.

    Signatures fall back to all of a text's terms if fewer than ``min_terms``, or a fraction below
    ``min_band_share``, are in the IDF range. So few terms would not be representative, and in an
    even larger near-duplicate cluster they would be just the words in which its members differ.
    """

    min_idf: float = 0.5
    max_idf: float = 8.0
    subset_shares: tuple[float, ...] = (
        (1 / 2,) * 3 + (1 / 8,) * 4 + (1 / 32,) * 8 + (1 / 128,) * 16
    )
    min_terms: int = 5
    seed: int = 0
    min_band_share: float = 0.25

    def __post_init__(self) -> None:
        if len(self.subset_shares) > _MAX_SUBSETS:
            raise ValueError(f"at most {_MAX_SUBSETS} subsets are possible")


@dataclass(frozen=True, eq=False)
class Lexicon:
    """Each ``term`` in the IDF range with its ``code``: a hash followed by a subset bitmask."""

    terms: DataFrame
    setting: IMatchConfig

    @classmethod
    def of(cls, docs: DataFrame, config: IMatchConfig = IMatchConfig()) -> Lexicon:
        """Build a lexicon from distinct texts (null as empty), aggregating counts map-side."""
        texts = distinct_rows(docs.selectExpr("coalesce(text, '') AS text"))
        doc_freqs = (
            texts.selectExpr(f"explode({_TERMS_SQL}) AS term").groupBy("term").count()
        )
        in_range = (
            f"ln({texts.count()} / count) BETWEEN {config.min_idf} AND {config.max_idf}"
        )
        code = _term_code_sql(config)
        terms = doc_freqs.filter(f"term <> '' AND {in_range}").selectExpr(
            "term", f"{code} AS code"
        )
        return cls(materialize(terms), config)

    def fingerprint(
        self, docs: DataFrame, keys: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Replace ``text`` with a deterministic ``fingerprint``, treating null text as empty.

        A fingerprint is a hyphen-separated list of signatures: one for the full lexicon, then one
        per subset, left blank if the text has no term in that subset. Exploded terms are regrouped
        by ``keys`` plus hashes of the whole row, so keys may be null or duplicated. Input already
        partitioned by some of the keys is not shuffled, provided the lexicon can be broadcast.

        A text with no terms falls back to a hash of its exact content. Returns one row per input
        row regardless of text length, and overwrites any existing ``fingerprint`` column.
        """
        row = F.struct(
            *[f"`{name}`" for name in docs.drop("text", "fingerprint").columns]
        )
        group_keys = {f"key_{i}": F.col(key) for i, key in enumerate(keys)} | {
            "digest": F.expr("xxhash64(coalesce(text, ''))"),
            "row_digest": F.xxhash64(F.to_json(row)),
        }
        key_cols = [column.alias(name) for name, column in group_keys.items()]
        texts = docs.select(*key_cols, row.alias("row"), "text")
        # Attach the pass-through columns only to the first term of each text.
        terms = texts.selectExpr(
            "*", f"posexplode({_TERMS_SQL}) AS (place, term)"
        ).selectExpr(*group_keys, "term", "if(place = 0, row, NULL) AS row")
        return (
            measured_join(terms, self.terms, ["term"], salt_by="digest, row_digest")
            .groupBy(*group_keys)
            .agg(
                F.expr("collect_set(code) AS in_band"),
                F.expr(
                    "collect_set(if(code IS NULL AND term <> '', term, NULL)) AS others"
                ),
                F.expr("first(row, true) AS row"),
                F.expr("count(row) AS repeats"),
            )
            .selectExpr(
                "row", "repeats", "digest", f"{self._signing_codes_sql()} AS codes"
            )
            .selectExpr("row", "repeats", f"{self._fingerprint_sql()} AS fingerprint")
            .selectExpr("*", "explode(sequence(1L, repeats))")
            .select("row.*", "fingerprint")
        )

    def _signing_codes_sql(self) -> str:
        min_by_share = (
            f"{self.setting.min_band_share}D * (size(in_band) + size(others))"
        )
        too_few_terms = (
            f"size(in_band) < greatest({self.setting.min_terms}, {min_by_share})"
        )
        all_terms = f"concat(in_band, transform(others, term -> {_term_code_sql(self.setting)}))"
        return f"sort_array(if({too_few_terms}, {all_terms}, in_band))"

    def _fingerprint_sql(self) -> str:
        n_subsets = len(self.setting.subset_shares)
        subsets = [
            f"filter(codes, code -> bit_get(code, {i}) = 1Y)" for i in range(n_subsets)
        ]
        signature = "if(size(kept) = 0, '', hex(xxhash64(kept)))"
        signatures = (
            f"transform(array({', '.join(['codes', *subsets])}), kept -> {signature})"
        )
        exact_fingerprint = f"concat(hex(digest), '{_SEPARATOR * n_subsets}')"
        term_fingerprint = f"array_join({signatures}, '{_SEPARATOR}')"
        return f"lower(if(size(codes) = 0, {exact_fingerprint}, {term_fingerprint}))"


def _term_code_sql(config: IMatchConfig) -> str:
    """Build SQL for the code of ``term``, which is the same inside and outside the IDF range."""
    subset_bits = [
        f"if(xxhash64(term, {config.seed}, {i}) / pow(2, 64) < {fraction - 0.5}, {1 << i}L, 0L)"
        for i, fraction in enumerate(config.subset_shares)
    ]
    return " | ".join([f"shiftleft(bigint(hash(term)), {_MAX_SUBSETS})", *subset_bits])


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching signatures, ignoring those blank in both fingerprints."""
    matches = F.zip_with(
        F.split(left, _SEPARATOR),
        F.split(right, _SEPARATOR),
        lambda x, y: F.when(F.concat(x, y) != "", x == y),
    )
    return F.size(F.filter(matches, lambda is_match: is_match)) / F.size(
        F.array_compact(matches)
    )
