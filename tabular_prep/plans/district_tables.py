"""Names, types and readers of the school-district panel tables.

The panel has two yearly extracts keyed by district name and school year -
enrolment counts per grade and district finances - plus the raw lines of CSV
deliveries that feed them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ENROLL_TABLE = "enroll_districts"
FINANCE_TABLE = "finance_districts"
LANDING_TABLE = "landing_lines"

GRADES = [f"G{g:02d}_A_A" for g in range(1, 13)]

# Pupil counts filled with their mean before labelling.
ENROLL_FILLED = ["A_A_A", "KG_A_A"] + GRADES + ["G01_G08_A_A", "G09_G12_A_A"]

# Every pupil-count column of the enrolment table, in stored order.
ENROLL_COUNTS = ["A_A_A", "PK_A_A", "KG_A_A"] + GRADES + ["G01_G08_A_A", "G09_G12_A_A"]

# The enrolment projection the workflow keeps after the year filter, in order.
ENROLL_KEPT = ["DISTRICT", "YEAR", "A_A_A", "KG_A_A", "G01_G08_A_A"] + GRADES + ["G09_G12_A_A", "PK_A_A"]

# Numeric enrolment features, in model order.
ENROLL_FEATURES = ["YEAR", "A_A_A", "KG_A_A", "G01_G08_A_A"] + GRADES + ["G09_G12_A_A"]

# Finance columns filled with their mean.
FINANCE_FILLED = ["ENROLL", "TCURONON"]

# Numeric finance features, in model order.
FINANCE_FEATURES = [
    "ENROLL",
    "TOTALREV",
    "TFEDREV",
    "TSTREV",
    "TLOCREV",
    "TOTALEXP",
    "TCURINST",
    "TCURSSVC",
    "TCURONON",
    "TCAPOUT",
]

# Columns of the modelling table, in order.
MODEL_TABLE_COLUMNS = (
    ["YEAR", "A_A_A", "KG_A_A", "G01_G08_A_A"]
    + GRADES
    + ["G09_G12_A_A", "Edu_group", "STATE"]
    + FINANCE_FEATURES
    + ["Edu_group1"]
)

# Hyphenated spellings of the two range columns in delivered CSV headers.
CSV_HEADER_SPELLING = {"G01_G08_A_A": "G01-G08_A_A", "G09_G12_A_A": "G09-G12_A_A"}

# Band rule: share of pupils in grades 9-12 below 0.3 is LOW, below 0.35 MID, else HIGH.
BAND_CUTS = [0.3, 0.35]
BAND_LABELS = ["LOW", "MID", "HIGH"]
# Ordinal model label: LOW 1, MID 2, anything else 3.
BAND_CODES = {"LOW": 1, "MID": 2}
BAND_CODE_DEFAULT = 3

KEY = ["DISTRICT", "YEAR"]

ENROLL_SCHEMA = T.StructType(
    [
        T.StructField("PRIMARY_KEY", T.StringType()),
        T.StructField("LEAID", T.LongType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("DISTRICT", T.StringType()),
        T.StructField("YEAR", T.IntegerType()),
        T.StructField("A_A_A", T.IntegerType()),
        T.StructField("PK_A_A", T.IntegerType()),
        T.StructField("KG_A_A", T.IntegerType()),
    ]
    + [T.StructField(g, T.IntegerType()) for g in GRADES]
    + [
        T.StructField("G01_G08_A_A", T.IntegerType()),
        T.StructField("G09_G12_A_A", T.IntegerType()),
        T.StructField("SOURCE_FILE", T.StringType()),
        T.StructField("LOADED_AT", T.TimestampType()),
    ]
)

FINANCE_SCHEMA = T.StructType(
    [
        T.StructField("PRIMARY_KEY", T.StringType()),
        T.StructField("LEAID", T.LongType()),
        T.StructField("STATE", T.StringType()),
        T.StructField("DISTRICT", T.StringType()),
        T.StructField("YEAR", T.IntegerType()),
        T.StructField("ENROLL", T.IntegerType()),
        T.StructField("TOTALREV", T.LongType()),
        T.StructField("TFEDREV", T.LongType()),
        T.StructField("TSTREV", T.LongType()),
        T.StructField("TLOCREV", T.LongType()),
        T.StructField("TOTALEXP", T.LongType()),
        T.StructField("TCURINST", T.LongType()),
        T.StructField("TCURSSVC", T.LongType()),
        T.StructField("TCURONON", T.DoubleType()),
        T.StructField("TCAPOUT", T.LongType()),
        T.StructField("SOURCE_FILE", T.StringType()),
        T.StructField("LOADED_AT", T.TimestampType()),
    ]
)

LANDING_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read one panel table stored as Parquet in ``folder``, with its stored schema."""
    return spark.read.parquet(table_path(folder, table))


def read_enroll(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ENROLL_TABLE)


def read_finance(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FINANCE_TABLE)


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LANDING_TABLE)
