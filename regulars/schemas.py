"""Declared schemas, column lists and the domain's fixed constants.

Input schemas are declared, never inferred: a CSV field that does not fit
its type is a malformed line, not a silently widened column.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 order columns, in the order of the order table and of its CSV files.
ORDER_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    ("order_date", T.DateType()),
    ("order_hour", T.IntegerType()),
    ("customer_order_rank", T.DoubleType()),
    ("is_failed", T.IntegerType()),
    ("voucher_amount", T.DoubleType()),
    ("delivery_fee", T.DoubleType()),
    ("amount_paid", T.DoubleType()),
    ("restaurant_id", T.LongType()),
    ("city_id", T.LongType()),
    ("payment_id", T.LongType()),
    ("platform_id", T.LongType()),
    ("transmission_id", T.LongType()),
]
ORDER_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in ORDER_FIELDS])
ORDER_COLUMNS = [n for n, _ in ORDER_FIELDS]

LABEL_FIELDS: list[tuple[str, T.DataType]] = [
    ("customer_id", T.StringType()),
    ("is_returning_customer", T.IntegerType()),
]
LABEL_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in LABEL_FIELDS])
LABEL_COLUMNS = [n for n, _ in LABEL_FIELDS]

# One stored line of a landed CSV file.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("line", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
    ]
)

KEY = "customer_id"
LABEL = "is_returning_customer"

# Money and rank columns: summarised by min, max and median per customer.
MEASURE_COLUMNS = ["customer_order_rank", "voucher_amount", "amount_paid", "delivery_fee"]
DOUBLE_COLUMNS = ["customer_order_rank", "voucher_amount", "delivery_fee", "amount_paid"]
# Categorical codes: counted by distinct values per customer.
ID_COLUMNS = ["restaurant_id", "city_id", "payment_id", "platform_id", "transmission_id"]
# Every order column that holds a number (all but the key and the date).
NUMERIC_ORDER_COLUMNS = [c for c in ORDER_COLUMNS if c not in ("customer_id", "order_date")]

# Years tracked by the year flags; the order history spans 2015 to 2017.
DEFAULT_YEARS = (2015, 2016, 2017)
# Hour-of-day classes: below 8 is night, 8 to 15 is day, 16 and up is evening.
NIGHT_ENDS_AT = 8
EVENING_STARTS_AT = 16
HOUR_CLASSES = ("day", "evening", "night")
