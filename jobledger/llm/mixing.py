"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that meet each source's token target, entropy balancing picks those closest in
relative entropy to sampling every document once. The rates have the form `exp(tilt * size)`, capped at the
maximum number of copies, with one `tilt` per source found by solving a convex dual. Each document appears
in one constraint, so the dual's Hessian is diagonal and a Newton step is a single aggregation. Tilts are
kept in a DataFrame to support any number of sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from jobledger.llm.corpus import deduplicate_by_key, total
from jobledger.operators.ordering import OrderedGroups, number_rows
from jobledger.operators.skew import estimate_size_bytes, adaptive_skew_join
from jobledger.sources.scratch import materialize

# Materialized summaries up to this size are coalesced to one partition to avoid a shuffle on every iteration.
ONE_TASK_BYTES = 4 << 20

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100


def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in `cycle` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    ranked = number_rows(sources, [], ["is_null", "source"], "rank")
    weight_idx = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(weight) for weight in cycle])[weight_idx].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    budget_share: float,
    max_copies: int,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document in `docs` (`doc_id`, `source`, `size`) to sample.

    The budget, `budget_share` times the total size, is allocated by `weights` (`source`, `weight`). Each
    source is capped at `max_copies` times its own size, and the excess is redistributed. Returns `doc_id`,
    `source`, `size`, `source_size`, the source's `target`, and the document's `rate` and `copies`. `copies`
    is the rate rounded up or down so that each source is within half a document of its target.

    Null is treated as a regular source, and a source without a positive weight gets no budget. A null or
    negative size counts as 0; such a document has rate 1 unless its source has a positive size and no
    budget. Rows are deduplicated with `deduplicate_by_key`. The result is deterministic for a given `seed`
    regardless of input partitioning: documents with equal rates are ranked for an extra copy by a hash of
    their `doc_id`. Other columns are dropped, and empty input produces empty output.
    """
    # Wrap the source in a struct for a null-safe join key: structs compare equal even when their field is null.
    source_key = struct(col("source").alias("name")).alias("source")
    size = greatest(col("size").cast("long"), lit(0)).alias("size")
    docs = deduplicate_by_key(
        materialize(docs.select("doc_id", source_key, size)), content="size"
    )
    histogram = _materialize_summary(
        docs.groupBy("source", "size").agg(F.sum("size").alias("tokens"))
    )
    source_sizes = histogram.groupBy("source").agg(F.sum("tokens").alias("source_size"))
    weights = weights.groupBy(source_key).agg(F.max("weight").alias("weight"))
    sources = source_sizes.join(weights, "source", "left").withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    tilts = _solve_tilts(
        histogram,
        _with_targets(_materialize_summary(sources), budget_share, max_copies),
        max_copies,
    )
    doc_rates = adaptive_skew_join(docs, tilts, ["source"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    mix = _round_to_copies(doc_rates, seed).withColumn("source", col("source.name"))
    return mix.select(
        "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def repeat_documents(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document in `docs`, unchanged, according to its `copies` in `mix`."""
    doc_structs = deduplicate_by_key(docs).select("doc_id", struct("*").alias("doc"))
    sampled = doc_structs.join(
        mix.select("doc_id", "copies").where(col("copies") > 0), "doc_id"
    )
    return sampled.select("doc", explode(sequence(lit(1), "copies"))).select("doc.*")


def _materialize_summary(df: DataFrame) -> DataFrame:
    materialized = materialize(df)
    return (
        materialized.coalesce(1)
        if estimate_size_bytes(materialized) <= ONE_TASK_BYTES
        else materialized
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_copies: int
) -> DataFrame:
    """Compute each source's token `target` by water-filling.

    Raises the level (tokens per unit of weight) until the budget is allocated or every source is capped.
    """
    budget = budget_share * total(sources, "source_size")
    cap = col("source_size") * max_copies
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        capped_tokens, uncapped_weight = sources.agg(
            F.sum(when(is_capped, cap)),
            _deterministic_sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (budget - (capped_tokens or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.select(
                "source",
                "source_size",
                least(cap, col("weight") * level).alias("target"),
            )
        level = next_level


def _deterministic_sum(value: Column) -> Column:
    """Sum doubles as decimals so that the result does not depend on row order."""
    return F.sum(value.cast("decimal(38, 10)")).cast("double")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when((col("target") > 0) | (col("source_size") == 0), capped_rate).otherwise(
        0.0
    )


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int
) -> DataFrame:
    """Solve the dual for each source's `tilt` with Newton's method.

    The rate cap makes the gradient non-smooth, so a step outside the current bracket falls back to bisection.
    """
    source_columns = ("source", "source_size", "target")
    tilt, low, high, gradient = map(col, ("tilt", "low", "high", "gradient"))
    # At this tilt, even a document of size 1 is sampled `max_copies` times.
    max_tilt = lit(float(max_copies))
    initial_tilt = when(
        col("target") >= col("source_size") * max_copies, max_tilt
    ).otherwise(0.0)
    min_tilt = least(log(try_divide("target", "source_size")), lit(0.0)) - 1
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": min_tilt, "high": max_tilt}
    )
    rate = _sampling_rate(max_copies)
    not_converged = F.abs(gradient) > _TOLERANCE * greatest("target", lit(1.0))

    for _ in range(_MAX_NEWTON_STEPS):
        derivatives = (
            adaptive_skew_join(histogram, state, ["source"])
            .groupBy(*source_columns, tilt, low, high)
            .agg(
                (_deterministic_sum(col("tokens") * rate) - col("target")).alias(
                    "gradient"
                ),
                _deterministic_sum(
                    when(rate < max_copies, col("tokens") * rate * col("size"))
                ).alias("hessian"),
            )
        )
        state = _materialize_summary(derivatives)
        if state.where(not_converged).count() == 0:
            return state.select(*source_columns, tilt)
        newton_tilt = tilt - try_divide(gradient, "hessian")
        next_tilt = when(
            (low < newton_tilt) & (newton_tilt < high), newton_tilt
        ).otherwise((low + high) / 2)
        state = state.withColumns(
            {
                "low": when(gradient < 0, tilt).otherwise(low),
                "high": when(gradient > 0, tilt).otherwise(high),
            }
        ).withColumn("tilt", when(not_converged, next_tilt).otherwise(tilt))
    raise RuntimeError(f"The rates have not converged in {_MAX_NEWTON_STEPS} steps")


def _round_to_copies(doc_rates: DataFrame, seed: int) -> DataFrame:
    """Round rates to `copies` by Pareto order sampling (Rosén, 1997), limited by tokens instead of sample size.

    Documents are ranked by a random key that favours rates with large fractional parts. They are rounded
    up in that order as long as doing so brings their source closer to its target.
    """
    base_copies = floor("rate")
    fraction = col("rate") - base_copies
    uniform = (pmod(xxhash64("doc_id", lit(seed)), lit(1 << 32)) + 0.5) / (1 << 32)
    rank_key = coalesce(
        try_divide(uniform * (1 - fraction), (1 - uniform) * fraction),
        lit(float("inf")),
    )
    ordered_groups = OrderedGroups.of(
        doc_rates.withColumn("turn", rank_key), ["source"], ["turn", "doc_id"]
    )
    with_totals = ordered_groups.scan(
        totals={"extra": col("size")}, overall={"certain": base_copies * col("size")}
    ).rows
    rounds_up = (fraction > 0) & (
        col("certain") + col("extra") - col("size") / 2 < col("target")
    )
    return with_totals.withColumn(
        "copies", (base_copies + rounds_up.cast("int")).cast("int")
    )
