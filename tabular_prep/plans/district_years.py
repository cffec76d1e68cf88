"""Jobs over district-years matched by district id: the published panel, repair
of missing counts, totals by load year, peer groups and next year's band.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_prep.functions.expressions import band, ratio
from tabular_prep.operators.versions import latest_by_key
from tabular_prep.plans.district_tables import (
    BAND_CUTS,
    BAND_LABELS,
    ENROLL_FILLED,
    GRADES,
    read_enroll,
    read_finance,
)
from tabular_prep.plans.landing import enroll_upsert_from_landing, finance_upsert_from_landing
from tabular_prep.plans.panel import LABEL, SEED, label_enrolment
from tabular_prep.session import Report, new_work_path, report_to, shared_dir
from tabular_prep.sources.files import parquet_write

DISTRICT_YEAR = ["LEAID", "YEAR"]
MONEY = ["TOTALREV", "TFEDREV", "TSTREV", "TLOCREV", "TOTALEXP"]

# Grades and the column that holds their total.
COUNT_GROUPS = [(GRADES[:8], "G01_G08_A_A"), (GRADES[8:], "G09_G12_A_A")]

PEER_MEASURES = ["high_prop", "FEDREV_prop", "TLOCREV_prop"]
PEER_GROUPS = 8

FORECAST_FEATURES = ["band_index", "high_prop", "previous_high_prop", "entering", "leaving"]


def latest_district_years(rows: DataFrame) -> DataFrame:
    """One row per (LEAID, YEAR): the latest load, ties by the greater PRIMARY_KEY."""
    return latest_by_key(rows, DISTRICT_YEAR, ["LOADED_AT", "PRIMARY_KEY"])


# ---------------------------------------------------------------------------
# The published panel
# ---------------------------------------------------------------------------


def high_school_band() -> tuple[Column, Column]:
    """Share of pupils in grades 9-12 and its band, both NULL unless the share
    lies strictly between 0 and 1."""
    share = ratio("G09_G12_A_A", "A_A_A")
    inside = (F.col("A_A_A") > 0) & (share > 0) & (share < 1)
    return F.when(inside, share), F.when(inside, band(share, BAND_CUTS, BAND_LABELS))


def match_district_years(enroll: DataFrame, finance: DataFrame) -> DataFrame:
    """One row per (LEAID, YEAR) of either side, with a note of the sides that
    have it. Names come from the enrolment row where it has them; differing
    spellings do not matter, as names are not matched. Nothing is filled in.
    Rows without a YEAR are left out."""
    version = ["PRIMARY_KEY", "LOADED_AT"]
    names = ["STATE", "DISTRICT"]
    left = enroll.where(F.col("YEAR").isNotNull()).select(*DISTRICT_YEAR, *version, *names, "A_A_A", "G09_G12_A_A")
    right = finance.where(F.col("YEAR").isNotNull()).select(*DISTRICT_YEAR, *version, *names, *MONEY)
    left = latest_district_years(left).drop(*version).withColumn("enrolled", F.lit(True))
    right = latest_district_years(right).drop(*version).withColumn("funded", F.lit(True))
    right = right.withColumnsRenamed({c: f"finance_{c}" for c in names})
    coverage = (
        F.when(F.col("enrolled") & F.col("funded"), "both").when(F.col("enrolled"), "enroll_only").otherwise("finance_only")
    )
    share, label = high_school_band()
    return left.join(right, DISTRICT_YEAR, "full").select(
        *DISTRICT_YEAR,
        coverage.alias("coverage"),
        *[F.coalesce(c, f"finance_{c}").alias(c) for c in names],
        "A_A_A",
        "G09_G12_A_A",
        share.alias("high_prop"),
        label.alias(LABEL),
        *MONEY,
    )


def publish_district_panel(enroll: DataFrame, finance: DataFrame, path: str, report: Report | None = None) -> None:
    """Write the panel of :func:`match_district_years` as Parquet to ``path``,
    and report the enrolment rows that had no YEAR."""
    parquet_write(match_district_years(enroll, finance), path)
    report = report_to(report)
    report.put("enrolment_rows_without_year", enroll.where(F.col("YEAR").isNull()).count())
    report.put("district_panel_path", path)


def district_panel_publish(spark: SparkSession, folder: str) -> DataFrame:
    """The analysis panel of all loads and landing deliveries, one row per
    district and school year."""
    path = new_work_path(spark, "district_panel")
    publish_district_panel(enroll_upsert_from_landing(spark, folder), finance_upsert_from_landing(spark, folder), path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Missing counts that the other counts of a row determine
# ---------------------------------------------------------------------------


def repair_counts(rows: DataFrame) -> DataFrame:
    """Restore a missing grade count or total where all others of its group are
    known, so that the grades add up to the total; ``n_repaired`` counts these.

    NULL and negative codes count as missing. What cannot be restored (two or
    more gaps, a negative difference, a total beyond the int range) becomes
    NULL; known counts stay as they are, even where they do not add up."""
    repaired: dict[str, Column] = {}
    for grades, total in COUNT_GROUPS:
        known = {c: F.when(F.col(c) >= 0, F.col(c)) for c in [*grades, total]}
        gaps = sum((c.isNull().cast("int") for c in known.values()), F.lit(0))
        added = sum((F.coalesce(known[g], F.lit(0)).cast("bigint") for g in grades), F.lit(0))
        for c in known:
            value = added if c == total else known[total] - added
            value = F.when((gaps == 1) & (value >= 0), value.try_cast("int"))
            repaired[c] = F.coalesce(known[c], value)
    was_missing = {c: F.coalesce(F.col(c) < 0, F.lit(True)) for c in repaired}
    restored = sum(((was_missing[c] & v.isNotNull()).cast("int") for c, v in repaired.items()), F.lit(0))
    return rows.withColumns({**repaired, "n_repaired": restored})


def enrolment_gap_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Every enrolment row with the grade counts and totals that can be restored."""
    counts = [c for grades, total in COUNT_GROUPS for c in [*grades, total]]
    rows = read_enroll(spark, folder).select("PRIMARY_KEY", "LOADED_AT", *counts)
    return repair_counts(rows)


# ---------------------------------------------------------------------------
# Every district-year as it was known at any time
# ---------------------------------------------------------------------------


def known_history(enroll: DataFrame, finance: DataFrame) -> DataFrame:
    """One row for each time at which a load of either table touched a
    district-year, with what both tables said from then until ``known_to``.

    Both tables are reduced to one row per district-year and load time, then a
    single sorted pass carries the last version of each side forward. Rows
    without a YEAR are left out; a side without a version yet is NULL."""
    sides = {"enroll": (enroll, ["A_A_A", "G09_G12_A_A"]), "finance": (finance, ["TOTALREV"])}
    loads = []
    for side, (table, values) in sides.items():
        version = F.struct(F.col("LOADED_AT").alias(f"{side}_loaded_at"), *values)
        rows = table.where(F.col("YEAR").isNotNull())
        loads.append(rows.select(*DISTRICT_YEAR, "LOADED_AT", "PRIMARY_KEY", version.alias(side)))
    both = loads[0].unionByName(loads[1], allowMissingColumns=True)
    last_named = [F.max_by(s, F.when(F.col(s).isNotNull(), F.col("PRIMARY_KEY"))).alias(s) for s in sides]
    times = both.groupBy(*DISTRICT_YEAR, F.col("LOADED_AT").alias("known_from")).agg(*last_named)
    order = Window.partitionBy(*DISTRICT_YEAR).orderBy("known_from")
    return times.select(
        *DISTRICT_YEAR,
        "known_from",
        F.lead("known_from").over(order).alias("known_to"),
        *[F.last(s, ignorenulls=True).over(order).alias(s) for s in sides],
    ).select(*DISTRICT_YEAR, "known_from", "known_to", "enroll.*", "finance.*")


def panel_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Pupils and revenue of every district-year, with the time for which each
    state of knowledge held. ``known_from <= t AND (known_to > t OR known_to IS
    NULL)`` gives the panel as it was known at time ``t``."""
    return known_history(read_enroll(spark, folder), read_finance(spark, folder))


# ---------------------------------------------------------------------------
# Totals as they stood at the end of each load year
# ---------------------------------------------------------------------------


def totals_by_vintage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, pupils and revenue per school year, as the latest versions known at
    the end of every calendar year (UTC) with a load give them.

    A version counts from the year it is loaded until a later year replaces
    it. So each one adds its amount in the first year and takes it away in the
    other; sums over these changes give every year's totals, and the tables are
    not read again for each of them."""

    def versions(table: DataFrame, kind: str, amount: str) -> DataFrame:
        value = F.coalesce(F.col(amount), F.lit(0)).cast("bigint")
        return table.select(F.lit(kind).alias("kind"), "PRIMARY_KEY", "YEAR", "LOADED_AT", value.alias("amount"))

    both = versions(read_enroll(spark, folder), "enroll", "A_A_A").unionByName(
        versions(read_finance(spark, folder), "finance", "TOTALREV")
    )
    loaded = F.year(F.to_utc_timestamp("LOADED_AT", F.current_timezone()))
    yearly = latest_by_key(both.withColumn("since", loaded), ["kind", "PRIMARY_KEY", "since"], ["LOADED_AT"])
    replaced = F.lead("since").over(Window.partitionBy("kind", "PRIMARY_KEY").orderBy("since"))
    spans = yearly.withColumn("replaced", replaced)
    steps = [F.struct(F.col(at).alias("at"), F.lit(sign).alias("sign")) for at, sign in (("since", 1), ("replaced", -1))]
    changes = spans.withColumn("change", F.explode(F.array(*steps))).where(F.col("change.at").isNotNull())
    sign = F.col("change.sign")
    names = {"enroll": ("n_enroll", "pupils"), "finance": ("n_finance", "total_revenue")}
    sums = []
    for kind, (n, amount) in names.items():
        mine = F.col("kind") == kind
        sums += [F.sum(F.when(mine, sign).otherwise(0)).alias(n), F.sum(F.when(mine, sign * F.col("amount")).otherwise(0)).alias(amount)]
    # One row per load year and school year from here on.
    shared_dir(spark)
    moved = changes.groupBy(F.col("change.at").alias("at"), "YEAR").agg(*sums).checkpoint()

    years = sorted(r["at"] for r in moved.select("at").distinct().collect())
    by_load = Window.partitionBy("YEAR").orderBy("at")
    columns = [c for pair in names.values() for c in pair]
    standing = moved.where(F.col("YEAR").isNotNull()).select(
        "YEAR", "at", F.lead("at").over(by_load).alias("until"), *[F.sum(c).over(by_load).alias(c) for c in columns]
    )
    held = F.filter(
        F.array(*[F.lit(y) for y in years]).cast("array<int>"),
        lambda y: (y >= F.col("at")) & (F.col("until").isNull() | (y < F.col("until"))),
    )
    return standing.where((F.col("n_enroll") > 0) | (F.col("n_finance") > 0)).select(
        F.explode(held).alias("as_of_year"), "YEAR", *columns
    )


# ---------------------------------------------------------------------------
# Peer groups
# ---------------------------------------------------------------------------


def group_peers(districts: DataFrame, measures: list[str], groups: int = PEER_GROUPS, seed: int = SEED) -> DataFrame:
    """Add ``peer_group``, found by k-means over the standardised ``measures``.

    The rows are stored once, since k-means reads them in every iteration. Of
    several starts the one with the smallest squared distances is kept."""
    shared_dir(districts.sparkSession)
    stored = districts.checkpoint()
    if stored.isEmpty():
        return stored.withColumn("peer_group", F.lit(None).cast("int"))
    scale = Pipeline(
        stages=[
            VectorAssembler(inputCols=measures, outputCol="__raw"),
            StandardScaler(inputCol="__raw", outputCol="__scaled", withMean=True, withStd=True),
        ]
    )
    scaled = scale.fit(stored).transform(stored).drop("__raw")
    fits = [
        KMeans(k=groups, maxIter=200, tol=1e-6, seed=seed + i, featuresCol="__scaled", predictionCol="peer_group").fit(scaled)
        for i in range(3)
    ]
    best = min(fits, key=lambda m: m.summary.trainingCost)
    return best.transform(scaled).drop("__scaled")


def peer_district_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Districts of similar grade and revenue mix, by their latest complete year."""
    panel = district_panel_publish(spark, folder)
    complete = panel.where((F.col("TOTALREV") > 0) & F.col("high_prop").isNotNull()).select(
        *DISTRICT_YEAR,
        "high_prop",
        ratio("TFEDREV", "TOTALREV").alias("FEDREV_prop"),
        ratio("TLOCREV", "TOTALREV").alias("TLOCREV_prop"),
    )
    latest = latest_by_key(complete.dropna(subset=PEER_MEASURES), ["LEAID"], ["YEAR"])
    return group_peers(latest, PEER_MEASURES)


# ---------------------------------------------------------------------------
# Next year's band
# ---------------------------------------------------------------------------


def band_history(enroll: DataFrame) -> DataFrame:
    """One banded row per (LEAID, YEAR) with the next year's band, where known,
    and features from this year and the one before.

    The grades that enter and leave grades 9-12 over the summer say most about
    how the share will move."""
    labelled = latest_district_years(label_enrolment(enroll))
    by_year = Window.partitionBy("LEAID").orderBy("YEAR")
    follows = F.lead("YEAR").over(by_year) == F.col("YEAR") + 1
    preceded = F.lag("YEAR").over(by_year) == F.col("YEAR") - 1
    return labelled.select(
        *DISTRICT_YEAR,
        LABEL,
        F.when(follows, F.lead(LABEL).over(by_year)).alias("next_group"),
        (F.array_position(F.lit(BAND_LABELS), F.col(LABEL)) - 1).cast("double").alias("band_index"),
        "high_prop",
        F.when(preceded, F.lag("high_prop").over(by_year)).otherwise(F.col("high_prop")).alias("previous_high_prop"),
        ratio("G08_A_A", "A_A_A").alias("entering"),
        ratio("G12_A_A", "A_A_A").alias("leaving"),
    )


def train_forecast(known: DataFrame, path: str) -> None:
    """Fit a forest on rows with a known ``next_group`` and save it to ``path``."""
    label = (F.array_position(F.lit(BAND_LABELS), F.col("next_group")) - 1).cast("double")
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=50, maxDepth=6, maxBins=128, seed=SEED)
    stages = [VectorAssembler(inputCols=FORECAST_FEATURES, outputCol="features"), forest]
    Pipeline(stages=stages).fit(known.withColumn("label", label)).save(path)


def next_year_band_forecast(spark: SparkSession, folder: str, report: Report | None = None) -> DataFrame:
    """Forecast of every district's band in the year after the last one, and in
    the last one itself, which the model has not seen.

    The model is saved, and the saved one makes the forecasts. Where history
    holds fewer than two different bands to learn from, the forecast is that
    the band stays."""
    columns = ["PRIMARY_KEY", "LOADED_AT", "LEAID", "DISTRICT", "YEAR", *ENROLL_FILLED]
    shared_dir(spark)
    latest = latest_by_key(read_enroll(spark, folder).select(*columns), ["PRIMARY_KEY"], ["LOADED_AT"]).checkpoint()
    history = band_history(latest).checkpoint()
    last = history.agg(F.max("YEAR")).first()[0]
    known = history.where((F.col("YEAR") <= F.lit(last) - 2) & F.col("next_group").isNotNull())
    wanted = history.where((F.col("YEAR") == last) | ((F.col("YEAR") == F.lit(last) - 1) & F.col("next_group").isNotNull()))
    forecast = F.col(LABEL)
    if known.select("next_group").distinct().count() > 1:
        path = new_work_path(spark, "band_forecast_model")
        train_forecast(known, path)
        wanted = PipelineModel.load(path).transform(wanted)
        forecast = F.element_at(F.lit(BAND_LABELS), F.col("prediction").cast("int") + 1)
    out = wanted.select(*DISTRICT_YEAR, LABEL, "next_group", forecast.alias("forecast"))
    hits = out.where(F.col("next_group").isNotNull()).agg(
        F.avg((F.col("forecast") == F.col("next_group")).cast("int")).alias("forecast"),
        F.avg((F.col(LABEL) == F.col("next_group")).cast("int")).alias("unchanged"),
    )
    report_to(report).put("accuracy_in_held_out_year", hits.first().asDict())
    return out
