"""Column names, types and source headers of the purchase data."""

from __future__ import annotations

from pyspark.sql import types as T

# The typed purchase table, in stored order.
PURCHASE_COLUMNS = [
    "purchase_id",
    "customer_id",
    "age",
    "gender",
    "item_purchased",
    "category",
    "purchase_amount",
    "location",
    "size",
    "color",
    "season",
    "review_rating",
    "subscription_status",
    "payment_method",
    "shipping_type",
    "discount_applied",
    "promo_code_used",
    "previous_purchases",
    "preferred_payment_method",
    "frequency_of_purchases",
    "purchased_at",
    "ingested_at",
]

# CSV header names of the store drop files, the column each binds to, and its
# Spark type.  Headers bind by exact name; any other header is ignored.
SOURCE_HEADERS = [
    ("Customer ID", "customer_id", "bigint"),
    ("Age", "age", "int"),
    ("Gender", "gender", "string"),
    ("Item Purchased", "item_purchased", "string"),
    ("Category", "category", "string"),
    ("Purchase Amount (USD)", "purchase_amount", "double"),
    ("Location", "location", "string"),
    ("Size", "size", "string"),
    ("Color", "color", "string"),
    ("Season", "season", "string"),
    ("Review Rating", "review_rating", "double"),
    ("Subscription Status", "subscription_status", "string"),
    ("Payment Method", "payment_method", "string"),
    ("Shipping Type", "shipping_type", "string"),
    ("Discount Applied", "discount_applied", "string"),
    ("Promo Code Used", "promo_code_used", "string"),
    ("Previous Purchases", "previous_purchases", "int"),
    ("Preferred Payment Method", "preferred_payment_method", "string"),
    ("Frequency of Purchases", "frequency_of_purchases", "string"),
]

SOURCE_COLUMNS = [name for _, name, _ in SOURCE_HEADERS]


class NumericColumn:
    """A numeric purchase column and the names its statistics go by."""

    def __init__(self, column: str, short: str, long: str, flag: str):
        self.column = column  # column in the purchase table
        self.short = short  # prefix of summary statistics, e.g. amt_q1
        self.long = long  # prefix of skewness and rates, e.g. amount_skewness
        self.flag = flag  # prefix of per-row flags, e.g. amount_outlier

    def __repr__(self) -> str:
        return f"NumericColumn({self.column!r})"


# The four numeric columns every statistical operator covers.
NUMERIC_COLUMNS = [
    NumericColumn("age", "age", "age", "age"),
    NumericColumn("purchase_amount", "amt", "amount", "amount"),
    NumericColumn("review_rating", "rating", "rating", "rating"),
    NumericColumn("previous_purchases", "prev", "previous_purchases", "prev_purchases"),
]

# The dashboard's five selectable dimensions, in display order.
FILTER_DIMENSIONS = ["location", "category", "season", "size", "color"]

# The page-slice dimensions; age_group is derived from age.
SLICE_DIMENSIONS = ["location", "category", "season", "size", "age_group", "gender"]


def sql_type_name(data_type: T.DataType) -> str:
    """SQL name of a Spark type, as a data catalog lists it."""
    if isinstance(data_type, T.LongType):
        return "BIGINT"
    if isinstance(data_type, T.IntegerType):
        return "INTEGER"
    if isinstance(data_type, T.ShortType):
        return "SMALLINT"
    if isinstance(data_type, T.DoubleType):
        return "DOUBLE"
    if isinstance(data_type, T.FloatType):
        return "FLOAT"
    if isinstance(data_type, T.StringType):
        return "VARCHAR"
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return "TIMESTAMP"
    if isinstance(data_type, T.DateType):
        return "DATE"
    if isinstance(data_type, T.BooleanType):
        return "BOOLEAN"
    if isinstance(data_type, T.DecimalType):
        return f"DECIMAL({data_type.precision},{data_type.scale})"
    return data_type.simpleString().upper()


PURCHASE_SCHEMA = T.StructType(
    [
        T.StructField("purchase_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("item_purchased", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("purchase_amount", T.DoubleType()),
        T.StructField("location", T.StringType()),
        T.StructField("size", T.StringType()),
        T.StructField("color", T.StringType()),
        T.StructField("season", T.StringType()),
        T.StructField("review_rating", T.DoubleType()),
        T.StructField("subscription_status", T.StringType()),
        T.StructField("payment_method", T.StringType()),
        T.StructField("shipping_type", T.StringType()),
        T.StructField("discount_applied", T.StringType()),
        T.StructField("promo_code_used", T.StringType()),
        T.StructField("previous_purchases", T.IntegerType()),
        T.StructField("preferred_payment_method", T.StringType()),
        T.StructField("frequency_of_purchases", T.StringType()),
        T.StructField("purchased_at", T.TimestampType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
