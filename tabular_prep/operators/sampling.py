"""Class sizes, Poisson oversampling, class rebalancing and keyed train/test splits.

Sampling with replacement is done the way Spark's own ``sample(True, f)``
does it - every row is emitted a Poisson(f) number of times - but with the
per-row mean chosen by class, so all classes are resampled in one pass over
the data with no shuffle. The draw either comes from ``rand(seed)``
(repeatable for a fixed input partitioning) or, given key columns, from a
hash of the key (repeatable under any partitioning and in other engines).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_prep.functions.expressions import keyed_uniform, poisson_count
from tabular_prep.session import Report, report_to


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per class, as (label, n)."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n"))


def collect_class_counts(df: DataFrame, label: str) -> dict:
    """``{class: rows}``; one small aggregate whose size is the number of classes."""
    return {r[label]: r["n"] for r in class_counts(df, label).collect()}


def class_ratios(counts: DataFrame, label: str, target) -> DataFrame:
    """Add ratio = n(target) / n per class; NULL everywhere when the target is absent.

    ``counts`` is the output of :func:`class_counts`, one row per class; its
    rows are gathered into one array (as long as the number of classes) so
    the target's size can be read next to every class without a join.
    """
    gathered = counts.agg(F.collect_list(F.struct(F.col(label).alias("c"), F.col("n").alias("n"))).alias("all"))
    mine = F.filter("all", lambda x: x["c"] == F.lit(target))
    n_target = F.when(F.size(mine) > 0, F.element_at(mine, 1)["n"])
    rows = F.transform(
        "all",
        lambda x: F.struct(
            x["c"].alias(label),
            x["n"].alias("n"),
            F.try_divide(n_target.cast("double"), x["n"].cast("double")).alias("ratio"),
        ),
    )
    return gathered.select(F.inline(rows))


def _draw(seed: int, key: Sequence[str] | None, purpose: str = "sample") -> Column:
    if key:
        return keyed_uniform(purpose, seed, *key)
    return F.rand(seed)


def _emit_copies(df: DataFrame, draw: Column, copies: Callable[[Column], Column]) -> DataFrame:
    """Emit each row ``copies(u)`` times (0 drops it), ``u`` being the row's uniform draw.

    The draw is a column of its own, made before it is read: inside the
    expression that counts CDF values Spark would draw anew for every value."""
    drawn = df.withColumn("__u", draw)
    repeated = F.explode(F.array_repeat(F.lit(True), copies(F.col("__u"))))
    return drawn.withColumn("__copy", repeated).drop("__copy", "__u")


def sample_with_replacement(
    df: DataFrame, fraction: float, seed: int = 1, key: Sequence[str] | None = None
) -> DataFrame:
    """Each row appears k ~ Poisson(fraction) times, independently; fraction may exceed 1."""
    return _emit_copies(df, _draw(seed, key), lambda u: poisson_count(u, fraction))


def rebalance_means(counts: Mapping, target) -> dict:
    """Poisson mean per class that brings its expected size to the target's."""
    n_target = counts[target]
    return {cls: n_target / n for cls, n in counts.items() if cls != target and n}


def largest_class(counts: Mapping):
    """The biggest class; ties go to the smallest label."""
    return sorted(counts.items(), key=lambda kv: (-kv[1], str(kv[0])))[0][0]


def rebalance_classes(
    df: DataFrame,
    label: str,
    target=None,
    seed: int = 1,
    key: Sequence[str] | None = None,
    counts: Mapping | None = None,
    report: Report | None = None,
) -> DataFrame:
    """Keep the target class whole and replace every other class by a Poisson
    sample of the target's expected size.

    ``target`` defaults to the largest class. Absent classes are skipped; when
    the target itself is absent nothing is resampled. Rows with a NULL label
    are kept once. Class sizes come from one aggregate (or ``counts``).
    """
    report = report_to(report)
    counts = dict(counts) if counts is not None else collect_class_counts(df, label)
    report.put("class_counts_before", dict(sorted(counts.items(), key=lambda kv: str(kv[0]))))
    if not counts:
        return df
    target = target if target is not None else largest_class(counts)
    if target not in counts:
        return df
    means = rebalance_means(counts, target)
    report.put("rebalance_means", means)
    lab = F.col(label)

    def copies(u: Column) -> Column:
        n = F.when(lab == F.lit(target), F.lit(1))
        for cls, mean in means.items():
            n = n.when(lab == F.lit(cls), poisson_count(u, mean))
        return n.otherwise(F.lit(1))

    return _emit_copies(df, _draw(seed, key), copies)


def split_part(
    keys: Sequence[str],
    train_share: float = 0.7,
    seed: int = 1,
    names: tuple[str, str] = ("train", "test"),
) -> Column:
    """'train' or 'test' from a hash of the key, so every copy of a key lands on
    the same side and the split does not depend on partitioning."""
    u = keyed_uniform("split", seed, *keys)
    return F.when(u < F.lit(train_share), F.lit(names[0])).otherwise(F.lit(names[1]))


def train_test_split(
    df: DataFrame, keys: Sequence[str], train_share: float = 0.7, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """Disjoint train and test parts by key; together they are the input."""
    tagged = df.withColumn("__part", split_part(keys, train_share, seed))
    train = tagged.where(F.col("__part") == "train").drop("__part")
    test = tagged.where(F.col("__part") == "test").drop("__part")
    return train, test
