"""Mix sources to target weights by upsampling and downsampling their documents.

A document's size is its word count, with words delimited by ASCII whitespace. Documents with a
null source are treated as a separate source. All steps use built-in DataFrame functions, and the
sources table is never collected to the driver, so any number of sources is supported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trapcast.operators.joins import measured_join
from trapcast.operators.ordering import add_row_numbers
from trapcast.runtime import materialize

_WORD_COUNT_SQL = r"bigint(regexp_count(coalesce(text, ''), r'[^\x20\x09-\x0D]+'))"

# Null-safe join key: a null source cannot collide with any named source.
_SOURCE_KEY_SQL = "coalesce(concat('=', source), '') AS source_key"

_OUTPUT_COLUMNS = ("size", "source_size", "target", "copies", "copy_no")


def source_sizes(docs: DataFrame) -> DataFrame:
    """Return each ``source`` with its total word count as ``source_size``."""
    return materialize(
        docs.groupBy("source").agg(F.expr(f"sum({_WORD_COUNT_SQL}) AS source_size"))
    )


def with_cycling_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    ranked = add_row_numbers(
        sources.select("source", "source_size"),
        [F.asc_nulls_last("source")],
        "place",
        start=0,
    )
    weight = F.lit(list(map(float, weights)))[
        (F.col("place") % len(weights)).cast("int")
    ]
    return ranked.select("source", "source_size", weight.alias("weight"))


def plan_mix(
    sources: DataFrame, *, budget_share: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute each source's ``target`` size and sampling ``rate`` from its size and ``weight``.

    A budget of ``budget_share`` times the total size is allocated by weight. Each target is capped
    at ``max_rate`` times the source's size, and the excess is redistributed until no target exceeds
    its cap. A source with no words, or a null or non-positive weight, gets a target and rate of 0.
    """
    weighted = sources.selectExpr(
        "source",
        "source_size",
        "greatest(double(weight), 0D) AS weight",
        f"{float(max_rate)}D * source_size AS ceiling",
    )
    # Water-filling: each iteration finds the level (size per unit of weight) that allocates the
    # budget remaining after the capped sources.
    level = 0.0
    while True:
        is_capped = f"ceiling <= {level}D * weight"
        remaining = f"{float(budget_share)}D * sum(source_size) - sum(if({is_capped}, ceiling, 0))"
        uncapped_weight = f"sum(if({is_capped}, 0, weight))"
        (next_level,) = weighted.selectExpr(
            f"try_divide({remaining}, {uncapped_weight})"
        ).first()
        if next_level is None or next_level <= level:
            break
        level = next_level

    target = f"least(ceiling, {level}D * weight)"
    rate = f"least(coalesce(try_divide({target}, source_size), 0), {float(max_rate)}D)"
    return weighted.selectExpr(
        "source", "source_size", f"{target} AS target", f"{rate} AS rate"
    )


def mix(
    docs: DataFrame, plan: DataFrame, *, seed: int = 0, keep_unused: bool = False
) -> DataFrame:
    """Emit each document floor(rate) times, plus once more with probability rate - floor(rate).

    Adds ``size``, ``source_size``, ``target``, ``copies`` and ``copy_no``, which runs from 1 to
    ``copies``. With ``keep_unused``, an unsampled document appears once with ``copy_no`` 0. Sources
    missing from the plan are not sampled.

    Sampling uses a hash of the seed and ``doc_id``, or of the text if the id is null. It is
    therefore deterministic across reruns and task retries, and duplicate rows get the same number
    of copies. Null or empty texts have size 0 and are sampled like any other. Existing columns with
    the same names as the output columns are overwritten.
    """
    documents = docs.drop(*_OUTPUT_COLUMNS).selectExpr(
        "struct(*) AS document",
        _SOURCE_KEY_SQL,
        f"{_WORD_COUNT_SQL} AS size",
        f"xxhash64({seed}L, bigint(doc_id), if(doc_id IS NULL, text, NULL)) AS draw",
    )
    rates = plan.selectExpr(_SOURCE_KEY_SQL, "source_size", "target", "rate")
    extra_copy = "int(shiftrightunsigned(draw, 11) / pow(2, 53) < rate - floor(rate))"
    sampled = measured_join(
        documents, rates, ["source_key"], salt_by="draw"
    ).selectExpr("*", f"coalesce(floor(rate) + {extra_copy}, 0) AS copies")
    if not keep_unused:
        sampled = sampled.filter("copies > 0")
    return sampled.selectExpr(
        "document.*",
        *_OUTPUT_COLUMNS[:-1],
        "explode(sequence(least(copies, 1), copies)) AS copy_no",
    )
