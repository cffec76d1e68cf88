"""Categorical encoding, feature assembly and chi-square feature ranking."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_prep.functions.stats import chi_square_upper_tail


def index_categories(col: str, out: str, handle_invalid: str = "error") -> StringIndexer:
    """0-based index, most frequent value first, ties in string order."""
    return StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid=handle_invalid)


def one_hot(col: str, out: str, drop_last: bool = True) -> OneHotEncoder:
    """Sparse indicator vector; with ``drop_last`` the last category is all zeros."""
    return OneHotEncoder(inputCol=col, outputCol=out, dropLast=drop_last)


def fit_category_encoding(df: DataFrame, col: str, handle_invalid: str = "error") -> PipelineModel:
    """Fit index and one-hot encoding of ``col``; outputs ``<col>Index`` and ``<col>Vec``."""
    pipe = Pipeline(stages=[index_categories(col, f"{col}Index", handle_invalid), one_hot(f"{col}Index", f"{col}Vec")])
    return pipe.fit(df.select(col))


def frequency_order(counts: dict) -> list[str]:
    """Categories most frequent first, ties in string order (the indexer's order)."""
    return [c for c, _ in sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))]


def encoding_from_counts(spark: SparkSession, col: str, counts: dict, handle_invalid: str = "error") -> PipelineModel:
    """The encoding :func:`fit_category_encoding` would fit, built from category
    frequencies the caller already aggregated, so no pass over the data is
    needed. NULL categories are not indexed."""
    labels = frequency_order({k: v for k, v in counts.items() if k is not None})
    indexer = StringIndexerModel.from_labels(labels, inputCol=col, outputCol=f"{col}Index", handleInvalid=handle_invalid)
    tiny = indexer.transform(spark.createDataFrame([(c,) for c in labels], T.StructType([T.StructField(col, T.StringType())])))
    encoder = one_hot(f"{col}Index", f"{col}Vec").fit(tiny)
    return PipelineModel(stages=[indexer, encoder])


def category_labels(encoding: PipelineModel) -> list[str]:
    """Categories in index order."""
    return list(encoding.stages[0].labels)


@dataclass(frozen=True)
class FeatureLayout:
    """Order of the assembled vector: numbers, one categorical one-hot, numbers."""

    before: Sequence[str]
    categorical: str | None
    after: Sequence[str]

    def input_columns(self) -> list[str]:
        cat = [f"{self.categorical}Vec"] if self.categorical else []
        return [*self.before, *cat, *self.after]

    def numeric_columns(self) -> list[str]:
        return [*self.before, *self.after]

    def names(self, categories: Sequence[str]) -> list[str]:
        """One name per vector position; one-hot slots are ``<column>=<category>``
        for every category but the last, which is all zeros."""
        cat = [f"{self.categorical}={c}" for c in categories[:-1]] if self.categorical else []
        return [*self.before, *cat, *self.after]

    def one_hot_positions(self, categories: Sequence[str]) -> set[int]:
        if not self.categorical:
            return set()
        start = len(self.before)
        return set(range(start, start + max(len(categories) - 1, 0)))


def assembler(layout: FeatureLayout, out: str = "features") -> VectorAssembler:
    """Concatenate the layout's columns; a missing value is an error, so drop
    incomplete rows first."""
    return VectorAssembler(inputCols=layout.input_columns(), outputCol=out, handleInvalid="error")


def assemble_features(
    df: DataFrame, layout: FeatureLayout, encoding: PipelineModel | None, out: str = "features"
) -> DataFrame:
    encoded = encoding.transform(df) if encoding is not None else df
    return assembler(layout, out).transform(encoded)


def vector_as_array(col: str) -> Column:
    return vector_to_array(F.col(col), "float64")


# ---------------------------------------------------------------------------
# Chi-square association between each feature and a label
# ---------------------------------------------------------------------------


# The position under which every row is counted once, whatever its vector holds.
_ALL_ROWS = -1


def _used_slots(df: DataFrame, features: str, label: str) -> DataFrame:
    """(position, value, label) for the non-zero slots of every row, and one
    entry at ``_ALL_ROWS`` for the row itself."""
    slots = F.transform(vector_as_array(features), lambda x, i: F.struct(i.alias("position"), x.alias("value")))
    itself = F.array(F.struct(F.lit(_ALL_ROWS).alias("position"), F.lit(1.0).alias("value")))
    used = F.filter(slots, lambda slot: slot["value"] != 0)
    return df.select(F.inline(F.concat(itself, used)), F.col(label).alias("label"))


def chi_square_statistics(used: DataFrame, labels: Sequence, width: int) -> list[tuple[int, float, int]]:
    """(position, Pearson chi-square, degrees of freedom) of value-by-label
    counts, for each of ``width`` vector slots.

    ``used`` comes from :func:`_used_slots`; every distinct value of a position
    is a category. Zeros have no rows: their cells are the label totals less
    the cells of all other values, so one-hot slots cost one row each time they
    are set. With cell counts o, value totals r, label totals c and N rows the
    statistic is N * (sum over labels of T_l / c_l - 1) with T_l = sum over
    values of o_l^2 / r. Two aggregations: per (position, value) with one
    counter per label (combined map-side), then per position, of which one row
    each reaches the driver.
    """
    lab = F.col("label")
    per_value = used.groupBy("position", "value").agg(
        *[F.count_if(lab == F.lit(v)).alias(f"o{i}") for i, v in enumerate(labels)],
        F.count(F.lit(1)).alias("r"),
    )
    aggs = [F.sum("r").alias("n"), F.count(F.lit(1)).alias("n_values")]
    for i in range(len(labels)):
        o = F.col(f"o{i}").cast("double")
        aggs += [F.sum(o * o / F.col("r")).alias(f"t{i}"), F.sum(F.col(f"o{i}")).alias(f"c{i}")]
    found = {r["position"]: r for r in per_value.groupBy("position").agg(*aggs).collect()}
    if _ALL_ROWS not in found:
        return []
    whole = found[_ALL_ROWS]
    out = []
    for position in range(width):
        row = found.get(position)
        n_values = row["n_values"] if row else 0
        zeros = whole["n"] - (row["n"] if row else 0)
        ratios = 0.0
        for i in range(len(labels)):
            squares = row[f"t{i}"] if row else 0.0
            if zeros:
                squares += (whole[f"c{i}"] - (row[f"c{i}"] if row else 0)) ** 2 / zeros
            ratios += squares / whole[f"c{i}"] if whole[f"c{i}"] else 0.0
        out.append((position, whole["n"] * (ratios - 1.0), (n_values + (zeros > 0) - 1) * (len(labels) - 1)))
    return out


def rank_chi_square(
    spark: SparkSession, stats: Sequence[tuple[int, float, int]], names: Sequence[str], k: int
) -> DataFrame:
    """Top ``k`` features: smallest p-value, then larger statistic, then smaller
    position. Spark SQL has no chi-square distribution, so the driver evaluates
    its tail, once per feature."""
    rows = [(pos, max(stat, 0.0), dof, chi_square_upper_tail(max(stat, 0.0), dof)) for pos, stat, dof in stats]
    rows.sort(key=lambda x: (x[3], -x[1], x[0]))
    out = [(i + 1, pos, names[pos], stat, dof, p) for i, (pos, stat, dof, p) in enumerate(rows[:k])]
    schema = T.StructType(
        [
            T.StructField("rank", T.IntegerType()),
            T.StructField("position", T.IntegerType()),
            T.StructField("feature_name", T.StringType()),
            T.StructField("statistic", T.DoubleType()),
            T.StructField("dof", T.LongType()),
            T.StructField("p_value", T.DoubleType()),
        ]
    )
    return spark.createDataFrame(out, schema)


def distinct_labels(df: DataFrame, label: str) -> list:
    """Label values present, sorted; as many rows as classes reach the driver."""
    return sorted(r[0] for r in df.select(label).distinct().collect())


def chi_square_select(
    spark: SparkSession,
    df: DataFrame,
    features: str,
    label: str,
    names: Sequence[str],
    k: int = 3,
    binned: bool = False,
    skip_positions: set[int] | frozenset = frozenset(),
    bins: int = 10,
    relative_error: float = 0.001,
    labels: Sequence | None = None,
) -> DataFrame:
    """Rank vector slots by chi-square association with ``label``; keep ``k``.

    Without ``binned`` every distinct value is a category (no cap on the
    number of values). With ``binned`` each slot not in ``skip_positions`` is
    first cut at approximate quantiles (``bins`` bins, rank error at most
    ``relative_error``); a value equal to a cut goes to the upper bin.
    """
    labels = sorted(labels) if labels is not None else distinct_labels(df, label)
    used = _used_slots(df, features, label)
    if binned:
        used = _binned(df, used, features, len(names), skip_positions, bins, relative_error)
    return rank_chi_square(spark, chi_square_statistics(used, labels, len(names)), names, k)


def _binned(
    df: DataFrame,
    values: DataFrame,
    features: str,
    width: int,
    skip: set[int] | frozenset,
    bins: int,
    relative_error: float,
) -> DataFrame:
    """``values`` with bins in place of the values of all positions but ``skip``,
    numbered so that zero lies in bin 0, which is left out like zeros are."""
    probs = [i / bins for i in range(1, bins)]
    cut_positions = [p for p in range(width) if p not in skip]
    cuts: dict[int, list[float]] = {}
    if cut_positions:
        arr = vector_as_array(features)
        slots = df.select(*[arr.getItem(p).alias(f"s{p}") for p in cut_positions])
        quantiles = slots.approxQuantile([f"s{p}" for p in cut_positions], probs, relative_error)
        for p, q in zip(cut_positions, quantiles):
            cuts[p] = sorted(set(float(x) for x in q))
    if not cuts:
        return values
    cut_map = F.create_map(
        *[x for p, c in cuts.items() for x in (F.lit(p), F.array(*[F.lit(v) for v in c]).cast("array<double>"))]
    )
    mine = F.element_at(cut_map, F.col("position"))
    bin_of_zero = F.size(F.filter(mine, lambda c: c <= 0))
    bin_index = (F.size(F.filter(mine, lambda c: c <= F.col("value"))) - bin_of_zero).cast("double")
    return values.withColumn("value", F.when(mine.isNotNull(), bin_index).otherwise(F.col("value"))).where("value != 0")
