"""Next year's pupils per grade, from how earlier classes moved up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tabular_prep.operators.versions import latest_by_key
from tabular_prep.plans.district_tables import GRADES, read_enroll
from tabular_prep.plans.district_years import latest_district_years
from tabular_prep.session import Report, report_to, shared_dir

LADDER = ["KG_A_A", *GRADES]
YEARS_OF_HISTORY = 3


def _by_year() -> WindowSpec:
    return Window.partitionBy("LEAID").orderBy("YEAR")


def class_steps(panel: DataFrame) -> DataFrame:
    """The counts of every district and year, and for each grade 1 to 12 what the
    year before had in the grade below (``below_G01_A_A`` and so on).

    ``panel`` has one row per (LEAID, YEAR). NULL and negative counts are
    missing, and so is all that a year without a row would have told."""
    by_year = _by_year()
    known = panel.select("LEAID", "YEAR", *[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in LADDER])
    follows = F.lag("YEAR").over(by_year) == F.col("YEAR") - 1
    below = [F.when(follows, F.lag(b).over(by_year)).alias(f"below_{c}") for b, c in zip(LADDER, GRADES)]
    return known.select("*", *below)


def years_used(targets: list[int], history: int = YEARS_OF_HISTORY) -> Column:
    """Whether a row's YEAR counts towards a forecast for ``targets`` or its outcome."""
    return F.col("YEAR").between(min(targets) - history - 1, max(targets))


def forecast_grades(panel: DataFrame, targets: list[int], history: int = YEARS_OF_HISTORY) -> DataFrame:
    """Forecasts for the years ``targets``, for every district with a row in the year before.

    ``ratio`` is how many pupils a grade had for each one in the grade below a
    year earlier, over the ``history`` years before the target; the forecast
    applies it to the grade below of the last year. Without a year in which both
    counts are known, or with none in the grade below, both are NULL.

    All grades of a district-year stay in one row until the end, so that a
    district's few rows meet once."""
    steps = class_steps(panel.where(years_used(targets, history)))
    by_year = _by_year()
    recent = by_year.rangeBetween(1 - history, 0)
    followed = F.lead("YEAR").over(by_year) == F.col("YEAR") + 1
    found, grades = [], []
    for grade, (b, c) in enumerate(zip(LADDER, GRADES), 1):
        here, below = F.col(c), F.col(f"below_{c}")
        both = here.isNotNull() & below.isNotNull()
        moved, before = (F.sum(F.when(both, n)).over(recent).cast("double") for n in (here, below))
        found += [F.try_divide(moved, before).alias(f"ratio_{c}"), F.when(followed, F.lead(c).over(by_year)).alias(f"actual_{c}")]
        ratio = F.col(f"ratio_{c}")
        grades.append(
            F.struct(F.lit(grade).alias("grade"), ratio.alias("ratio"), (ratio * F.col(b)).alias("forecast"), F.col(f"actual_{c}").alias("actual"))
        )
    target = F.col("YEAR") + 1
    return steps.select("*", *found).where(target.isin(targets)).select(target.alias("YEAR"), "LEAID", F.inline(F.array(*grades)))


def grade_progression_forecast(spark: SparkSession, folder: str, report: Report | None = None) -> DataFrame:
    """Pupils per grade forecast for the year after the last one, and for the
    last one itself beside its outcome, whose total absolute error is reported."""
    shared_dir(spark)
    columns = ["PRIMARY_KEY", "LOADED_AT", "LEAID", "YEAR", *LADDER]
    latest = latest_by_key(read_enroll(spark, folder).select(*columns), ["PRIMARY_KEY"], ["LOADED_AT"])
    latest = latest.where(F.col("YEAR").isNotNull()).checkpoint()
    last = latest.agg(F.max("YEAR")).first()[0]
    targets = [last or 0, (last or 0) + 1]
    panel = latest_district_years(latest.where(years_used(targets))).checkpoint()
    out = forecast_grades(panel, targets)
    error = out.where(F.col("YEAR") == last).agg(F.sum(F.abs(F.col("forecast") - F.col("actual")))).first()[0]
    report_to(report).put("absolute_error_in_last_year", error)
    return out
