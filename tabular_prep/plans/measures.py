"""Jobs on the size and revenue of districts: filling missing counts from related
ones, the spread of sizes, and how unequally revenue is spread.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_prep.operators.quantiles import quantiles, take_in_files
from tabular_prep.operators.related import fill_related, hidden_count_errors, learn_ratios
from tabular_prep.operators.relational import union_all
from tabular_prep.plans.district_tables import ENROLL_KEPT, GRADES, read_enroll, read_finance
from tabular_prep.plans.district_years import district_panel_publish
from tabular_prep.plans.panel import year_filter
from tabular_prep.session import Report, new_work_path, report_to

SHARES = [0.05, 0.25, 0.5, 0.75, 0.95]


def _related_counts() -> dict[str, list[str]]:
    """For each count, those that move with it: up to two grades on either side,
    the totals, and all pupils."""
    ladder = ["KG_A_A", *GRADES]
    related = {}
    for i, c in enumerate(ladder):
        total = "G09_G12_A_A" if c in GRADES[8:] else "G01_G08_A_A"
        related[c] = [*ladder[max(0, i - 2) : i], *ladder[i + 1 : i + 3], total, "A_A_A"]
    related["G01_G08_A_A"] = [*GRADES[:8], "A_A_A"]
    related["G09_G12_A_A"] = [*GRADES[8:], "A_A_A"]
    return related


RELATED_COUNTS = _related_counts()


def enroll_related_impute(spark: SparkSession, folder: str, report: Report | None = None) -> DataFrame:
    """Enrolment rows from 2010 with pupils, every missing count estimated from the
    row's other counts. Reports the mean error on known counts hidden for the
    purpose, next to that of filling in the column's mean."""
    rows = year_filter(read_enroll(spark, folder)).select(*[c for c in ENROLL_KEPT if c != "PK_A_A"])
    report_to(report).put("errors_on_hidden_counts", hidden_count_errors(rows, RELATED_COUNTS))
    return fill_related(rows, learn_ratios(rows, RELATED_COUNTS))


def panel_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of pupils and of revenue over the rows of each school year, from
    a stored summary of every source file."""
    root = new_work_path(spark, "file_summaries")
    parts = []
    for table, measure in ((read_enroll(spark, folder), "A_A_A"), (read_finance(spark, folder), "TOTALREV")):
        path = f"{root}/{measure}"
        take_in_files(table.select("SOURCE_FILE", "YEAR", measure), "SOURCE_FILE", ["YEAR"], measure, path)
        parts.append(quantiles(spark.read.parquet(path), ["YEAR"], SHARES).select(F.lit(measure).alias("measure"), "*"))
    return union_all(*parts)


def revenue_inequality(panel: DataFrame) -> DataFrame:
    """Pupil-weighted Gini coefficient of revenue per pupil for each state and year.

    Districts are put in order of revenue per pupil. Each one's differences from
    all before it then follow from two running sums, so no pairs are formed."""
    group = ["STATE", "YEAR"]
    rows = panel.where("A_A_A > 0 AND TOTALREV > 0").select(
        *group, F.col("A_A_A").cast("double").alias("w"), F.col("TOTALREV").cast("double").alias("r"), "A_A_A", "TOTALREV"
    )
    before = Window.partitionBy(*group).orderBy(F.col("r") / F.col("w")).rowsBetween(Window.unboundedPreceding, -1)
    pupils, revenue = (F.coalesce(F.sum(c).over(before), F.lit(0.0)) for c in ("w", "r"))
    ranked = rows.withColumn("apart", F.col("r") * pupils - F.col("w") * revenue)
    sums = ranked.groupBy(*group).agg(
        F.count("*").alias("n_districts"), F.sum("A_A_A").alias("pupils"), F.sum("TOTALREV").alias("revenue"), F.sum("apart").alias("apart")
    )
    per_pupil = F.col("revenue") / F.col("pupils")
    gini = F.greatest(F.col("apart") / (F.col("pupils").cast("double") * F.col("revenue")), F.lit(0.0))
    return sums.select(*group, "n_districts", "pupils", per_pupil.alias("revenue_per_pupil"), gini.alias("gini"))


def state_revenue_inequality(spark: SparkSession, folder: str) -> DataFrame:
    """How unequally revenue per pupil is spread over the districts of each state and year."""
    return revenue_inequality(district_panel_publish(spark, folder))
