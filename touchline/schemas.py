"""Explicit schemas of the warehouse tables and of the typed frames built from them.

Every field is nullable and no key is unique: the tables are bags of rows.
"""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw warehouse tables (timestamps are instants, stored as UTC).
QUOTE_OPTIONS = _struct(
    ("store_file", StringType()),
    ("first_order_at", TimestampType()),
    ("first_quote_at", TimestampType()),
    ("credit_accepted", DoubleType()),
    ("order_revenue", DoubleType()),
    ("e_mail", StringType()),
    ("telephone1", StringType()),
    ("option_ref", StringType()),
    ("updated_at", TimestampType()),
)

WEB_APPOINTMENTS = _struct(
    ("appt_id", LongType()),
    ("appt_at", TimestampType()),
    ("phone", StringType()),
    ("email", StringType()),
    ("updated_at", TimestampType()),
)

RUN_TRANSCRIPTS = _struct(
    ("log_file", StringType()),
    ("line_no", IntegerType()),
    ("line", StringType()),
)

# Typed extracts: day-precision dates, 32-bit amounts and ids.
OPTIONS = _struct(
    ("store_file", StringType()),
    ("first_order_date", DateType()),
    ("first_quote_date", DateType()),
    ("credit_accepted", FloatType()),
    ("order_revenue", FloatType()),
    ("e_mail", StringType()),
    ("telephone1", StringType()),
    ("option_ref", StringType()),
)

APPOINTMENTS = _struct(
    ("appt_id", IntegerType()),
    ("appt_date", DateType()),
    ("phone", StringType()),
    ("email", StringType()),
)

# The attribution report, columns in export order.
REPORT = _struct(
    ("option_ref", StringType()),
    ("quote_date", DateType()),
    ("order_date", DateType()),
    ("order_revenue", FloatType()),
    ("credit_accepted", FloatType()),
    ("email", StringType()),
    ("store_id", StringType()),
    ("appt_id", IntegerType()),
    ("appt_date", DateType()),
)

REPORT_COLUMNS = [f.name for f in REPORT.fields]
