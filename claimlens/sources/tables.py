"""Explicit schemas and readers for the stored tables.

Every table is read with its declared schema, never an inferred one, so a
malformed file fails fast and the Parquet reader only decodes the columns a
query asks for (column pruning) and can push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
SCORE = T.DecimalType(5, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


DEPARTMENTS = _schema(("dept_id", T.IntegerType()), ("dept_name", T.StringType()), ("budget", MONEY))

CATEGORIES = _schema(("category_id", T.IntegerType()), ("category_name", T.StringType()))

STAFF = _schema(
    ("user_id", T.LongType()),
    ("username", T.StringType()),
    ("full_name", T.StringType()),
    ("role", T.StringType()),
    ("dept_id", T.IntegerType()),
    ("is_active", T.BooleanType()),
    ("created_at", T.TimestampType()),
)

# The 15 fields an edit may change, in stored-table order.
EDITABLE_FIELDS = [
    "title", "dept_id", "category_id", "amount", "purchase_date", "gap_days", "is_affidavit",
    "has_receipt", "is_weekend", "is_round", "seller", "payment_method", "description",
    "risk_score", "triage",
]

_REPORT_HEAD = [
    ("report_id", T.LongType()),
    ("title", T.StringType()),
    ("dept_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("amount", MONEY),
    ("purchase_date", T.DateType()),
    ("submission_date", T.DateType()),
    ("gap_days", T.IntegerType()),
    ("is_affidavit", T.BooleanType()),
    ("has_receipt", T.BooleanType()),
    ("is_weekend", T.BooleanType()),
    ("is_round", T.BooleanType()),
    ("seller", T.StringType()),
    ("payment_method", T.StringType()),
    ("description", T.StringType()),
    ("risk_score", SCORE),
    ("triage", T.StringType()),
    ("status", T.StringType()),
    ("reviewed_by", T.StringType()),
    ("review_date", T.DateType()),
]
_REPORT_LIFECYCLE = [
    ("manager_name", T.StringType()),
    ("decision_date", T.DateType()),
    ("rejection_reason", T.StringType()),
    ("reimbursed_by", T.StringType()),
    ("reimbursed_date", T.DateType()),
    ("submitted_by", T.LongType()),
]

REPORTS = _schema(*_REPORT_HEAD, *_REPORT_LIFECYCLE, ("created_at", T.TimestampType()))
LEGACY_REPORTS = _schema(*_REPORT_HEAD, ("created_at", T.TimestampType()))
REPORT_COLUMNS = REPORTS.fieldNames()
LIFECYCLE_COLUMNS = [n for n, _ in _REPORT_LIFECYCLE]

SUBMISSIONS = _schema(
    ("submission_key", T.StringType()),
    ("title", T.StringType()),
    ("dept_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("amount", MONEY),
    ("purchase_date", T.DateType()),
    ("submission_date", T.DateType()),
    ("has_receipt", T.BooleanType()),
    ("seller", T.StringType()),
    ("payment_method", T.StringType()),
    ("description", T.StringType()),
    ("submitted_by", T.LongType()),
    ("received_at", T.TimestampType()),
)

ACTIONS = _schema(
    ("action_id", T.LongType()),
    ("ts", T.TimestampType()),
    ("report_id", T.LongType()),
    ("action", T.StringType()),
    ("actor_id", T.LongType()),
    ("actor_name", T.StringType()),
    ("actor_role", T.StringType()),
    ("reason", T.StringType()),
)

PATCHES = T.StructType(
    [
        T.StructField("report_id", T.LongType()),
        T.StructField("action_id", T.LongType()),
        T.StructField("set_columns", T.ArrayType(T.StringType())),
    ]
    + [REPORTS[name] for name in EDITABLE_FIELDS]
)

TRAINING_CLAIMS = _schema(
    ("exp_id", T.LongType()),
    ("exp_date", T.DateType()),
    ("submitted_date", T.DateType()),
    ("dept_id", T.IntegerType()),
    ("category_id", T.IntegerType()),
    ("amount", MONEY),
    ("is_round", T.BooleanType()),
    ("is_affidavit", T.BooleanType()),
    ("gap_days", T.IntegerType()),
    ("is_weekend", T.BooleanType()),
    ("label", T.IntegerType()),
)

PREDICTIONS = _schema(
    ("id", T.LongType()), ("model", T.StringType()), ("label", T.IntegerType()), ("probability", T.DoubleType())
)

RECEIPTS = _schema(
    ("receipt_id", T.LongType()), ("report_id", T.LongType()), ("seller_tax_id", T.StringType()), ("receipt_number", T.StringType()),
    ("issued_on", T.DateType()), ("total", MONEY)
)

SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "categories": CATEGORIES,
    "staff": STAFF,
    "reports": REPORTS,
    "legacy_reports": LEGACY_REPORTS,
    "submissions": SUBMISSIONS,
    "actions": ACTIONS,
    "patches": PATCHES,
    "training_claims": TRAINING_CLAIMS,
    "predictions": PREDICTIONS,
    "receipts": RECEIPTS,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def stream_path(base_dir: str, name: str) -> str:
    """A path for reading a table as a stream.  Streams take folders or patterns, so this pattern matches
    the one path of the table, be it a single file or a folder of part files."""
    return f"{base_dir.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessors for the tables of one folder (each read is a plan, not data)."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base_dir, name)
        raise AttributeError(name)
