"""Filling missing counts from the other counts of the same row.

For a column and each candidate, one aggregate gives the ratio of their sums over the rows
that have both, and a second one how far that ratio is off. A missing value is
then the mean of what its best ``USED`` predictors say, out of those that the
row has. A large row so gets large values, and a row of zeros gets zeros.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.operators.clean import fill_values

USED = 2

# For each column, its predictors and the factor for each, the best first.
Ratios = Mapping[str, Sequence[tuple[str, float]]]


def known_count(c: str) -> Column:
    """The count, or NULL where it is missing or a negative code."""
    return F.when(F.col(c) >= 0, F.col(c))


def learn_ratios(df: DataFrame, candidates: Mapping[str, Sequence[str]]) -> Ratios:
    """``candidates``: the columns that may predict each column to be filled.
    Two aggregates over ``df``; one number for each pair reaches the driver."""
    pairs = [(t, p) for t, predictors in candidates.items() for p in predictors]
    known = df.select(*[known_count(c).cast("double").alias(c) for c in dict.fromkeys(c for pair in pairs for c in pair)])
    both = known.agg(
        *[F.sum(F.when(F.col(p).isNotNull(), F.col(t))).alias(f"t{i}") for i, (t, p) in enumerate(pairs)],
        *[F.sum(F.when(F.col(t).isNotNull(), F.col(p))).alias(f"p{i}") for i, (t, p) in enumerate(pairs)],
    ).first()
    factors = {pair: both[f"t{i}"] / both[f"p{i}"] for i, pair in enumerate(pairs) if both[f"p{i}"]}
    if not factors:
        return {t: [] for t in candidates}
    off = known.agg(*[F.avg(F.abs(F.col(t) - F.col(p) * f)).alias(f"e{i}") for i, ((t, p), f) in enumerate(factors.items())]).first()
    ranked = sorted(zip(off, factors.items()), key=lambda x: (x[0], x[1][0]))
    return {t: [(p, f) for _, ((target, p), f) in ranked if target == t] for t in candidates}


def fill_related(df: DataFrame, ratios: Ratios) -> DataFrame:
    """``df`` with an estimate, rounded, for every missing count of the columns in
    ``ratios``. A row without any known predictor, and a column without any known
    count, stay as they are. Filling again changes nothing."""
    filled = {}
    for c, predictors in ratios.items():
        if not predictors:
            continue
        said = F.filter(F.array(*[known_count(p) * f for p, f in predictors]), lambda x: x.isNotNull())
        best = F.slice(said, 1, USED)
        mean = F.aggregate(best, F.lit(0.0), lambda a, x: a + x) / F.nullif(F.size(best), F.lit(0))
        filled[c] = F.when(F.col(c) >= 0, F.col(c)).otherwise(F.coalesce(F.round(mean).try_cast(df.schema[c].dataType), F.col(c)))
    return df.withColumns(filled) if filled else df


def hidden_count_errors(
    df: DataFrame, candidates: Mapping[str, Sequence[str]], percent: int = 5, seed: int = 1
) -> dict[str, tuple[float, float]]:
    """``{column: (error, error of the mean fill)}`` when ``percent`` of the known
    counts are hidden: the mean absolute difference from what was hidden.

    What is hidden depends on the row's values alone. A column without hidden
    counts has no entry."""
    targets, content = list(candidates), F.xxhash64(F.lit(seed), *df.columns)
    hide = {c: F.pmod(F.xxhash64(F.lit(c), "content"), F.lit(100)) < percent for c in targets}
    masked = df.withColumn("content", content).withColumns({f"{c} hidden": F.when(hide[c], known_count(c)) for c in targets})
    masked = masked.withColumns({c: F.when(F.col(f"{c} hidden").isNull(), F.col(c)) for c in targets})
    means = fill_values(masked, targets)
    filled = fill_related(masked, learn_ratios(masked, candidates))
    errors = [F.avg(F.abs(F.col(c) - F.col(f"{c} hidden"))).alias(c) for c in targets]
    plain = [F.avg(F.abs(F.lit(means[c][1]).cast("double") - F.col(f"{c} hidden"))).alias(f"{c} mean") for c in targets]
    row = filled.agg(*errors, *plain).first()
    return {c: (row[c], row[f"{c} mean"]) for c in targets if row[c] is not None}
