"""The district panel workflow: raw enrolment and finance rows to a labelled
modelling table, and the jobs that inspect each step.

Steps, in order:

1. keep enrolment rows from 2010 with pupils, project the counts;
2. fill missing counts with their mean (one aggregate per table);
3. mask district names that are only digits;
4. compute the share of pupils in grades 9-12 and keep 0 < share < 1;
5. band the share LOW / MID / HIGH;
6. optionally rebalance the bands by Poisson oversampling;
7. inner-join to finance rows on (DISTRICT, YEAR) by exact equality;
8. encode the band as the ordinal label 1 / 2 / 3.

Every job function below takes ``(spark, folder)``, where ``folder`` holds the
panel tables as Parquet, and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_prep.functions.expressions import band, is_digits, ordinal_encode, ratio, regex_extract
from tabular_prep.operators.clean import fill_values, impute_mean, mask_digit_values
from tabular_prep.operators.relational import (
    drop_incomplete,
    filter_open_range,
    join_on_keys,
    rename_columns,
    sql_view,
)
from tabular_prep.operators.sampling import (
    class_counts as count_classes,
    class_ratios as ratios_to_target,
    collect_class_counts,
    rebalance_classes,
    sample_with_replacement,
    split_part,
)
from tabular_prep.operators.versions import latest_by_key
from tabular_prep.plans.district_tables import (
    BAND_CODE_DEFAULT,
    BAND_CODES,
    BAND_CUTS,
    BAND_LABELS,
    CSV_HEADER_SPELLING,
    ENROLL_FILLED,
    ENROLL_KEPT,
    FINANCE_FILLED,
    KEY,
    MODEL_TABLE_COLUMNS,
    read_enroll,
    read_finance,
)
from tabular_prep.session import Report, new_work_path, report_to
from tabular_prep.sources.files import parquet_write, read_saved_table

LABEL = "Edu_group"
CODE = "Edu_group1"
TARGET_BAND = "LOW"
SEED = 1


# ---------------------------------------------------------------------------
# Building blocks over DataFrames
# ---------------------------------------------------------------------------


def normalise_enroll_names(enroll: DataFrame) -> DataFrame:
    """Give the hyphenated range columns of CSV extracts SQL-safe names."""
    return rename_columns(enroll, {v: k for k, v in CSV_HEADER_SPELLING.items()})


def year_filter(enroll: DataFrame) -> DataFrame:
    """School years from 2010 with at least one pupil; a NULL in either fails."""
    return normalise_enroll_names(enroll).where((F.col("YEAR") >= 2010) & (F.col("A_A_A") > 0))


def enroll_fills(kept: DataFrame) -> dict:
    """Means of the 16 pupil counts over the filtered rows (one aggregate)."""
    return fill_values(kept, ENROLL_FILLED)


def finance_fills(finance: DataFrame) -> dict:
    """Means of finance enrolment and other current spending over all rows."""
    return fill_values(finance, FINANCE_FILLED)


def fill_finance(finance: DataFrame, fills: dict | None = None) -> DataFrame:
    return impute_mean(finance, FINANCE_FILLED, fills if fills is not None else finance_fills(finance))


def label_enrolment(enroll: DataFrame, fills: dict | None = None) -> DataFrame:
    """Filter, fill, mask, bound and band enrolment rows.

    All input columns are carried; ``high_prop`` and ``Edu_group`` are added.
    ``fills`` defaults to the means over the filtered rows themselves.
    """
    kept = year_filter(enroll)
    fills = fills if fills is not None else enroll_fills(kept)
    filled = impute_mean(kept, ENROLL_FILLED, fills)
    masked = mask_digit_values(filled, "DISTRICT")
    shares = masked.withColumn("high_prop", ratio("G09_G12_A_A", "A_A_A"))
    bounded = filter_open_range(shares, "high_prop", 0.0, 1.0)
    return bounded.withColumn(LABEL, band("high_prop", BAND_CUTS, BAND_LABELS))


def band_code(c: str = LABEL):
    return ordinal_encode(c, BAND_CODES, default=BAND_CODE_DEFAULT)


def join_panel(labelled: DataFrame, finance: DataFrame, how: str = "inner") -> DataFrame:
    """Join labelled enrolment rows to finance rows on exact (DISTRICT, YEAR).

    Enrolment columns that finance also has (STATE, PRIMARY_KEY, ...) are
    taken from the finance side, as the modelling table expects.
    """
    right_cols = set(finance.columns) - set(KEY)
    left = labelled.select(*[c for c in labelled.columns if c not in right_cols])
    if how == "inner":
        return join_on_keys(left, finance, KEY, "inner")
    # Rows whose DISTRICT is NULL can never match. Sending them through the
    # shuffle would put all of them into one partition, so they bypass it.
    unmatched = left.where(F.col("DISTRICT").isNull())
    for f in finance.schema.fields:
        if f.name not in KEY:
            unmatched = unmatched.withColumn(f.name, F.lit(None).cast(f.dataType))
    matched = join_on_keys(left.where(F.col("DISTRICT").isNotNull()), finance, KEY, how)
    return matched.unionByName(unmatched)


def modelling_rows(joined: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The modelling table columns in order, plus any ``keep`` columns in front."""
    with_code = joined.withColumn(CODE, band_code())
    return with_code.select(*keep, *MODEL_TABLE_COLUMNS)


def panel_model_rows(
    enroll: DataFrame,
    finance: DataFrame,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Raw tables to modelling rows, without rebalancing; one mean aggregate per table."""
    return modelling_rows(join_panel(label_enrolment(enroll), fill_finance(finance)), keep)


def rebalance_bands(labelled: DataFrame, report: Report | None = None, seed: int = SEED) -> DataFrame:
    """Keep LOW whole; replace MID and HIGH by Poisson samples of LOW's size."""
    report = report_to(report)
    out = rebalance_classes(labelled, LABEL, target=TARGET_BAND, seed=seed, report=report)
    return out


def paired_sums(labelled: DataFrame, finance: DataFrame, by: list[str], sums: dict) -> DataFrame:
    """Counts and sums over the joined panel without building its pairs.

    Both sides are reduced per (DISTRICT, YEAR) first: an enrolment group of n
    rows meets each of m finance rows n times, so n * m rows and n times the
    finance sums. ``by`` names enrolment columns; ``sums`` maps names to
    expressions over finance rows. A key with very many rows on both sides
    costs no more than any other.
    """
    left = labelled.where(F.col("DISTRICT").isNotNull()).groupBy(*KEY, *by).agg(F.count("*").alias("__n"))
    right = finance.groupBy(*KEY).agg(F.count("*").alias("__m"), *[F.sum(e).alias(name) for name, e in sums.items()])
    joined = join_on_keys(left, right, KEY)
    return joined.groupBy(*by).agg(
        F.sum(F.col("__n") * F.col("__m")).alias("n_rows"), *[F.sum(F.col("__n") * F.col(name)).alias(name) for name in sums]
    )


def band_summary(labelled: DataFrame, finance: DataFrame) -> DataFrame:
    """Joined rows and their total revenue per band."""
    sums = paired_sums(labelled, finance, [LABEL], {"total_revenue": F.col("TOTALREV").cast("bigint")})
    return sums.select(F.col(LABEL).alias("band"), "n_rows", F.col("total_revenue").cast("bigint"))


def latest_panel(spark: SparkSession, folder: str, finance_columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """Banded enrolment and finance rows of every district-year's latest load.

    Only the columns that follow-up steps read are carried through the choice
    of the latest row. The enrolment side is stored, since the means and the
    bands both need it.
    """
    version = ["PRIMARY_KEY", "LOADED_AT"]
    enroll = read_enroll(spark, folder).select(*version, *KEY, *ENROLL_FILLED)
    latest = latest_by_key(enroll, ["PRIMARY_KEY"], ["LOADED_AT"]).checkpoint()
    finance = read_finance(spark, folder).select(*version, *KEY, *finance_columns)
    return label_enrolment(latest), latest_by_key(finance, ["PRIMARY_KEY"], ["LOADED_AT"])


# ---------------------------------------------------------------------------
# Jobs
# ---------------------------------------------------------------------------


# The year-and-pupil filter with the workflow's projection, as SQL over the
# enrolment table bound as {enroll}.
YEAR_FILTER_SQL = f"SELECT {', '.join(ENROLL_KEPT)} FROM {{enroll}} WHERE YEAR >= 2010 AND A_A_A > 0"


def enroll_year_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Enrolment rows from 2010 with pupils, projected to the 19 workflow columns."""
    return sql_view(spark, YEAR_FILTER_SQL, enroll=normalise_enroll_names(read_enroll(spark, folder)))


def enroll_mean_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Filtered enrolment rows with missing counts filled by their column mean."""
    kept = year_filter(read_enroll(spark, folder)).select(*[c for c in ENROLL_KEPT if c != "PK_A_A"])
    return impute_mean(kept, ENROLL_FILLED, enroll_fills(kept))


def finance_mean_impute(spark: SparkSession, folder: str) -> DataFrame:
    """All finance rows with ENROLL and TCURONON gaps (NaN included) filled by their mean."""
    return fill_finance(read_finance(spark, folder))


def digit_district_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct district name, whether it is only digits, and its masked value."""
    names = read_enroll(spark, folder).select(F.col("DISTRICT").alias("district_in")).distinct()
    flag = is_digits("district_in")
    return names.select(
        "district_in",
        flag.alias("is_digits"),
        F.when(~flag, F.col("district_in")).alias("district_out"),
    )


def new_year_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct YEAR with its text form cut by the pattern ``.(-)*(\\w+)``
    (group 2) and its digits-only copy."""
    years = read_enroll(spark, folder).select("YEAR").distinct()
    text = F.col("YEAR").cast("string")
    return years.select(
        "YEAR",
        regex_extract(text, r".(-)*(\w+)", 2).alias("new_year"),
        F.when(is_digits(text), text).alias("year_digits"),
    )


def high_school_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of pupils in grades 9-12 per kept district-year, strictly inside (0, 1)."""
    return label_enrolment(read_enroll(spark, folder)).select(
        "DISTRICT", "YEAR", "A_A_A", "G09_G12_A_A", "high_prop"
    )


def enrolment_band(spark: SparkSession, folder: str) -> DataFrame:
    """LOW / MID / HIGH band of every kept district-year."""
    return label_enrolment(read_enroll(spark, folder)).select("DISTRICT", "YEAR", "high_prop", LABEL)


def band_ordinal_code(spark: SparkSession, folder: str) -> DataFrame:
    """Ordinal code of each band value present in the joined panel, with its rows."""
    counts = paired_sums(label_enrolment(read_enroll(spark, folder)), read_finance(spark, folder), [LABEL], {})
    return counts.select(LABEL, band_code().alias(CODE), F.col("n_rows").alias("n"))


def revenue_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Federal and local revenue as shares of total revenue, per finance row."""
    fin = read_finance(spark, folder)
    return fin.select(
        "PRIMARY_KEY",
        "LOADED_AT",
        ratio("TFEDREV", "TOTALREV").alias("FEDREV_prop"),
        ratio("TLOCREV", "TOTALREV").alias("TLOCREV_prop"),
    )


def finance_complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Finance rows without any missing value."""
    return drop_incomplete(read_finance(spark, folder))


def modelling_table_unbalanced(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled modelling table without class rebalancing."""
    return panel_model_rows(read_enroll(spark, folder), read_finance(spark, folder))


def build_modelling_table(
    enroll: DataFrame, finance: DataFrame, path: str, report: Report | None = None
) -> None:
    """Build the rebalanced modelling table and write it as Parquet to ``path``.

    Fails if ``path`` exists. Class sizes before and after rebalancing are
    reported.
    """
    report = report_to(report)
    labelled = label_enrolment(enroll)
    balanced = rebalance_bands(labelled, report)
    report.put("class_counts_after", dict(sorted(collect_class_counts(balanced, LABEL).items())))
    table = modelling_rows(join_panel(balanced, fill_finance(finance)))
    parquet_write(table, path, mode="error")
    report.put("modelling_table_path", path)


def modelling_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save the rebalanced modelling table; return the saved rows."""
    path = new_work_path(spark, "modelling_table")
    build_modelling_table(read_enroll(spark, folder), read_finance(spark, folder), path)
    return read_saved_table(spark, path)


def modelling_table_reload(spark: SparkSession, folder: str) -> DataFrame:
    """Build the modelling table, then read it back in a fresh session, as a
    training job that restarts from the saved table would."""
    path = new_work_path(spark, "modelling_table")
    build_modelling_table(read_enroll(spark, folder), read_finance(spark, folder), path)
    return read_saved_table(spark.newSession(), path)


def band_revenue_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Joined district-years and their total revenue per enrolment band."""
    return band_summary(label_enrolment(read_enroll(spark, folder)), read_finance(spark, folder))


def latest_panel_band_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The band summary over the latest loaded version of every district-year."""
    return band_summary(*latest_panel(spark, folder, ["TOTALREV"]))


def state_band_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per pupil by finance STATE, YEAR and band over the latest panel,
    and its distance to band LOW of the same state and year (NULL without one).

    Joined rows without a total revenue are left out; one of 0 counts. Both
    sides are reduced per key before they meet, as in :func:`paired_sums`.
    """
    labelled, finance = latest_panel(spark, folder, ["STATE", "TOTALREV"])
    left = labelled.where(F.col("DISTRICT").isNotNull()).groupBy(*KEY, F.col(LABEL).alias("band")).agg(
        F.count("*").alias("n"), F.sum(F.col("A_A_A").cast("bigint")).alias("a")
    )
    right = finance.where(F.col("TOTALREV").isNotNull()).groupBy(*KEY, "STATE").agg(
        F.count("*").alias("m"), F.sum("TOTALREV").alias("r")
    )
    totals = join_on_keys(left, right, KEY).groupBy("STATE", "YEAR", "band").agg(
        F.sum(F.col("n") * F.col("m")).alias("n_rows"),
        F.sum(F.col("n") * F.col("r")).alias("total_revenue"),
        F.sum(F.col("a") * F.col("m")).alias("pupils"),
    )
    per_pupil = totals.withColumn("revenue_per_pupil", ratio("total_revenue", "pupils"))
    low = F.max(F.when(F.col("band") == TARGET_BAND, F.col("revenue_per_pupil"))).over(Window.partitionBy("STATE", "YEAR"))
    return per_pupil.withColumn("gap_to_low", F.col("revenue_per_pupil") - low)


def panel_join(spark: SparkSession, folder: str) -> DataFrame:
    """Banded enrolment rows joined to finance rows on exact (DISTRICT, YEAR)."""
    left = label_enrolment(read_enroll(spark, folder)).select("DISTRICT", "YEAR", "high_prop", LABEL)
    right = read_finance(spark, folder).select("DISTRICT", "YEAR", "STATE", "TOTALREV", "LOADED_AT")
    return join_panel(left, right, "inner").select(
        "DISTRICT", "YEAR", "high_prop", LABEL, "STATE", "TOTALREV", "LOADED_AT"
    )


def panel_left_join(spark: SparkSession, folder: str) -> DataFrame:
    """Every banded enrolment row, with finance columns where a row matches."""
    left = label_enrolment(read_enroll(spark, folder)).select("DISTRICT", "YEAR", "high_prop", LABEL)
    right = read_finance(spark, folder).select("DISTRICT", "YEAR", "STATE", "TOTALREV", "LOADED_AT")
    return join_panel(left, right, "left").select(
        "DISTRICT", "YEAR", "high_prop", LABEL, "STATE", "TOTALREV", "LOADED_AT"
    )


def unmatched_district_years(spark: SparkSession, folder: str) -> DataFrame:
    """Banded district-years (named) that no finance row matches exactly."""
    banded = label_enrolment(read_enroll(spark, folder)).where(F.col("DISTRICT").isNotNull())
    per_key = banded.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    # Distinct keys, combined map-side: a key repeated in many finance rows
    # reaches the anti join once instead of piling into one task.
    finance_keys = read_finance(spark, folder).select(*KEY).distinct()
    return per_key.join(finance_keys, on=KEY, how="left_anti")


def join_loss_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Per enrolment STATE: banded rows, rows lost to masked names, rows lost to
    unmatched keys, and the joined pairs that remain."""
    banded = label_enrolment(read_enroll(spark, folder)).select("STATE", *KEY)
    matches = read_finance(spark, folder).groupBy(*KEY).agg(F.count(F.lit(1)).alias("m"))
    named = banded.where(F.col("DISTRICT").isNotNull()).join(matches, on=KEY, how="left")
    unnamed = banded.where(F.col("DISTRICT").isNull()).withColumn("m", F.lit(None).cast("bigint"))
    rows = named.unionByName(unnamed)
    return rows.groupBy("STATE").agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count_if(F.col("DISTRICT").isNull()).alias("null_district"),
        F.count_if(F.col("DISTRICT").isNotNull() & F.col("m").isNull()).alias("unmatched"),
        F.coalesce(F.sum("m"), F.lit(0)).cast("bigint").alias("joined_pairs"),
    )


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Banded enrolment rows per band, before rebalancing."""
    return count_classes(label_enrolment(read_enroll(spark, folder)), LABEL)


def class_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per band and the ratio n(LOW) / n, the Poisson mean used to rebalance."""
    return ratios_to_target(class_counts(spark, folder), LABEL, TARGET_BAND)


def poisson_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """A with-replacement sample of the HIGH band sized to the LOW band in expectation."""
    banded = label_enrolment(read_enroll(spark, folder)).select("DISTRICT", "YEAR", "high_prop", LABEL)
    counts = collect_class_counts(banded, LABEL)
    high = banded.where(F.col(LABEL) == "HIGH")
    if not counts.get("HIGH") or TARGET_BAND not in counts:
        return high.where(F.lit(False))
    return sample_with_replacement(high, counts[TARGET_BAND] / counts["HIGH"], seed=SEED)


def class_rebalance(spark: SparkSession, folder: str) -> DataFrame:
    """Banded rows with LOW kept whole and MID, HIGH Poisson-resampled to LOW's size."""
    banded = label_enrolment(read_enroll(spark, folder)).select("DISTRICT", "YEAR", "high_prop", LABEL)
    report = Report()
    balanced = rebalance_bands(banded, report)
    report.put("class_counts_after", dict(sorted(collect_class_counts(balanced, LABEL).items())))
    return balanced


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each modelling row tagged 'train' or 'test' by a hash of its district-year."""
    rows = panel_model_rows(read_enroll(spark, folder), read_finance(spark, folder), keep=("DISTRICT",))
    return rows.select("DISTRICT", "YEAR", CODE, split_part(KEY, 0.7, SEED).alias("part"))


def district_name_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """District-years (by LEAID and YEAR) whose enrolment and finance rows share
    no DISTRICT spelling: the rows an exact-name join loses to spelling.

    Each side is first reduced to its distinct spellings per district-year
    (a set as large as the spellings of one district-year), then the two
    sides are joined on (LEAID, YEAR).
    """

    def spellings(df: DataFrame, name: str) -> DataFrame:
        named = df.where(F.col("DISTRICT").isNotNull() & F.col("YEAR").isNotNull())
        return named.groupBy("LEAID", "YEAR").agg(F.array_sort(F.collect_set("DISTRICT")).alias(name))

    enroll = spellings(read_enroll(spark, folder), "enroll_names")
    finance = spellings(read_finance(spark, folder), "finance_names")
    both = enroll.join(finance, on=["LEAID", "YEAR"], how="inner")
    return both.where(~F.arrays_overlap("enroll_names", "finance_names"))


def normalised_name(c: str = "DISTRICT"):
    """District name compared without regard to case, repeated or outer spaces,
    or composed versus decomposed accents (ICU case-insensitive collation)."""
    return F.collate(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")), "UNICODE_CI")


def name_normalised_join_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Per band: named banded rows, how many find a finance row under the exact
    name and under the normalised name, and the joined pairs each match gives.

    Finance rows are first reduced to one count per key (exact and
    normalised), so each banded row meets at most one row on either join.
    """
    banded = label_enrolment(read_enroll(spark, folder)).where(F.col("DISTRICT").isNotNull())
    finance = read_finance(spark, folder).where(F.col("DISTRICT").isNotNull())
    exact = finance.groupBy("DISTRICT", "YEAR").agg(F.count(F.lit(1)).alias("m_exact"))
    loose = finance.groupBy(normalised_name().alias("__name"), "YEAR").agg(F.count(F.lit(1)).alias("m_norm"))
    rows = (
        banded.select(LABEL, "DISTRICT", "YEAR", normalised_name().alias("__name"))
        .join(exact, on=["DISTRICT", "YEAR"], how="left")
        .join(loose, on=["__name", "YEAR"], how="left")
    )
    return rows.groupBy(F.col(LABEL).alias("band")).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count("m_exact").alias("matched_exact"),
        F.count("m_norm").alias("matched_normalised"),
        F.coalesce(F.sum("m_exact"), F.lit(0)).cast("bigint").alias("pairs_exact"),
        F.coalesce(F.sum("m_norm"), F.lit(0)).cast("bigint").alias("pairs_normalised"),
    )


def band_share_by_state_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per enrolment STATE and YEAR: banded district-years, the share in each
    band and the mean grade 9-12 share, to follow the bands over time.

    One aggregation with one counter per band, combined map-side, so a state
    holding a large share of rows is reduced before the shuffle.
    """
    banded = label_enrolment(read_enroll(spark, folder))
    n = F.count(F.lit(1))
    shares = [F.count_if(F.col(LABEL) == F.lit(b)) for b in BAND_LABELS]
    agg = banded.groupBy("STATE", "YEAR").agg(
        n.alias("n"),
        *[c.alias(f"n_{b.lower()}") for c, b in zip(shares, BAND_LABELS)],
        F.avg("high_prop").alias("mean_high_prop"),
    )
    return agg.select(
        "STATE",
        "YEAR",
        "n",
        *[(F.col(f"n_{b.lower()}") / F.col("n")).alias(f"share_{b.lower()}") for b in BAND_LABELS],
        "mean_high_prop",
    )


def band_finance_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per band of the joined panel: rows, revenue per enrolled pupil, the
    federal and local shares of revenue, and the instruction share of
    spending, each a ratio of sums so large districts weigh by their size.

    A row counts towards a ratio only if it has both of its numbers."""
    ratios = {
        "revenue_per_pupil": ("TOTALREV", "ENROLL"),
        "federal_share": ("TFEDREV", "TOTALREV"),
        "local_share": ("TLOCREV", "TOTALREV"),
        "instruction_share": ("TCURINST", "TOTALEXP"),
    }
    sums = {}
    for name, (top, bottom) in ratios.items():
        both = F.col(top).isNotNull() & F.col(bottom).isNotNull()
        sums |= {f"{name}_{c}": F.when(both, F.col(c).cast("double")) for c in (top, bottom)}
    labelled = label_enrolment(read_enroll(spark, folder))
    totals = paired_sums(labelled, fill_finance(read_finance(spark, folder)), [LABEL], sums)
    shares = [F.try_divide(f"{n}_{top}", f"{n}_{bottom}").alias(n) for n, (top, bottom) in ratios.items()]
    return totals.select(F.col(LABEL).alias("band"), "n_rows", *shares)


def band_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How districts move between bands from one school year to the next:
    rows (from_band, to_band, n) over consecutive years of the same LEAID.

    Each district-year is first reduced to the band of its latest load (ties
    between rows of one load go to the greater band name; one aggregate,
    combined map-side), so the per-district window sees at most one row per
    year.
    """
    banded = label_enrolment(read_enroll(spark, folder))
    latest_first = F.struct(F.col("LOADED_AT"), F.col(LABEL))
    yearly = banded.groupBy("LEAID", "YEAR").agg(F.max_by(LABEL, latest_first).alias("band"))
    by_year = Window.partitionBy("LEAID").orderBy("YEAR")
    moves = yearly.select(
        F.lag("band").over(by_year).alias("from_band"),
        F.col("band").alias("to_band"),
        (F.col("YEAR") - F.lag("YEAR").over(by_year)).alias("gap"),
    )
    return moves.where(F.col("gap") == 1).groupBy("from_band", "to_band").agg(F.count(F.lit(1)).alias("n"))


def panel_join_by_leaid(spark: SparkSession, folder: str) -> DataFrame:
    """Per band: banded rows, how many find a finance row by exact district
    name and by district id (LEAID) in the same year, and the joined pairs
    each key gives - to choose the key of the modelling table.

    Finance rows are first reduced to one count per key, so each banded row
    meets at most one row on either join.
    """
    banded = label_enrolment(read_enroll(spark, folder))
    finance = read_finance(spark, folder)
    by_name = finance.where(F.col("DISTRICT").isNotNull()).groupBy("DISTRICT", "YEAR").agg(
        F.count(F.lit(1)).alias("m_name")
    )
    by_id = finance.groupBy("LEAID", "YEAR").agg(F.count(F.lit(1)).alias("m_id"))
    rows = (
        banded.select(LABEL, "DISTRICT", "LEAID", "YEAR")
        .join(by_name, on=["DISTRICT", "YEAR"], how="left")
        .join(by_id, on=["LEAID", "YEAR"], how="left")
    )
    return rows.groupBy(F.col(LABEL).alias("band")).agg(
        F.count(F.lit(1)).alias("labelled"),
        F.count("m_name").alias("matched_by_name"),
        F.count("m_id").alias("matched_by_leaid"),
        F.coalesce(F.sum("m_name"), F.lit(0)).cast("bigint").alias("pairs_by_name"),
        F.coalesce(F.sum("m_id"), F.lit(0)).cast("bigint").alias("pairs_by_leaid"),
    )
