"""Districts matched by name, for sources that share no district id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_prep.functions.expressions import is_digits
from tabular_prep.operators.names import match_names
from tabular_prep.plans.district_tables import read_enroll, read_finance
from tabular_prep.session import shared_dir


def district_name_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Every enrolment district name and the finance district of the same state
    that it means, whatever its case, spacing, accents and abbreviations."""
    shared_dir(spark)
    named = F.col("DISTRICT").isNotNull() & ~is_digits("DISTRICT")
    enroll, finance = (t.where(named) for t in (read_enroll(spark, folder), read_finance(spark, folder)))
    return match_names(enroll, finance, "STATE", "DISTRICT", "finance_district")
