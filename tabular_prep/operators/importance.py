"""How much a model relies on each feature: what accuracy it loses on held-out
rows when that feature's values are exchanged among them.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_prep.operators.features import vector_as_array

REPEATS = 5
END = 2**30  # beyond the last slot of any vector


def shuffled(df: DataFrame, seed: int = 1) -> tuple[DataFrame, int]:
    """``df`` in random order with ``place`` from 0, stored; and its number of rows.

    The order comes from a distributed sort, the places from the sizes of its
    partitions, of which only one number each reaches the driver."""
    draw = f"draw {seed}"
    stored = df.withColumn(draw, F.rand(seed)).orderBy(draw).drop(draw).checkpoint()
    part = F.spark_partition_id()
    sizes = {r["part"]: r["n"] for r in stored.groupBy(part.alias("part")).agg(F.count("*").alias("n")).collect()}
    starts, n = [], 0
    for i in range(max(sizes, default=-1) + 1):
        starts.append(n)
        n += sizes.get(i, 0)
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    return stored.withColumn("place", F.get(F.array(*map(F.lit, starts or [0])), part) + within), n


def cuts(slots: Sequence[int]) -> list[int]:
    """Where a vector changes between its own and the given values, from 0 on,
    if it takes the given ones at ``slots``; negative slots don't exist."""
    found = [0]
    for slot in sorted({s for s in slots if s >= 0}):
        if len(found) > 1 and found[-1] == slot:
            found[-1] = slot + 1
        else:
            found += [slot, slot + 1]
    return found


def permutation_accuracy(
    rows: DataFrame,
    n: int,
    features: str,
    label: str,
    groups: Mapping[str, Sequence[int]],
    predict: Callable[[DataFrame], DataFrame],
    repeats: int = REPEATS,
    seed: int = 1,
) -> dict[str, float]:
    """Accuracy with the vector slots of each group exchanged together, mean of ``repeats``.

    ``rows`` and ``n`` come from :func:`shuffled`. In each repeat a row takes the
    values of the row a random distance ahead in that random order, so every
    value is used once. ``predict`` adds ``prediction``. All groups and repeats
    are scored in one job."""
    if not n or not groups:
        return {}
    draws = random.Random(seed)
    steps = [F.lit(draws.randrange(1, n) if n > 1 else 0) for _ in range(repeats)]
    other = rows.select(F.col("place").alias("giver"), vector_as_array(features).alias("given"))
    own = rows.select(label, vector_as_array(features).alias("own"), "place", F.explode(F.array(*steps)).alias("step"))
    pairs = own.withColumn("giver", (F.col("place") + F.col("step")) % n).join(other, "giver")
    # Whole stretches are copied: to decide slot by slot would take longer than the prediction.
    bounds = {g: cuts(at) for g, at in groups.items()}
    pieces = max(map(len, bounds.values()))
    padded = [F.struct(F.lit(g).alias("group"), F.array(*map(F.lit, b + [END] * (pieces + 1 - len(b)))).alias("cuts")) for g, b in bounds.items()]
    each = pairs.select(label, "own", "given", F.inline(F.array(*padded)))
    cut = F.col("cuts")
    mixed = F.concat(*[F.slice("given" if i % 2 else "own", cut[i] + 1, cut[i + 1] - cut[i]) for i in range(pieces)])
    scored = predict(each.select(label, "group", array_to_vector(mixed).alias(features)))
    right = (F.col("prediction") == F.col(label)).cast("int")
    return {r["group"]: r["accuracy"] for r in scored.groupBy("group").agg(F.avg(right).alias("accuracy")).collect()}
