"""Small purchase tables whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from tillroll.schema import PURCHASE_COLUMNS, PURCHASE_SCHEMA

T0 = dt.datetime(2025, 3, 1, 12, 0, 0)

# Twelve hand-checkable purchase rows: (customer_id, age, gender, category,
# purchase_amount, location, subscription_status, previous_purchases,
# frequency_of_purchases).  Rows 1 and 2 are exact copies; row 9 has no
# amount and no previous purchases; rows 11 and 12 are guest checkouts.
EDGE_ROWS = [
    (1, 18, "Male", "Clothing", 10.0, "Montana", "Yes", 40, "Weekly"),
    (1, 18, "Male", "Clothing", 10.0, "Montana", "Yes", 40, "Weekly"),
    (2, 25, "Female", "Clothing", 20.0, "Idaho", "YES", 39, "Bi-Weekly"),
    (2, 26, "Female", "Footwear", 30.0, "Idaho", "No", 40, "Bi-Weekly"),
    (3, 35, "Male", "Footwear", 40.0, "Nevada", None, 20, "Fortnightly"),
    (4, 36, "Female", "Accessories", 50.0, None, "Y", 19, "MONTHLY"),
    (5, 50, "Male", "Accessories", 60.0, "Montana", "No", 9, "Annually"),
    (6, 51, "Male", "Outerwear", 70.0, "Idaho", "No", 10, "annually"),
    (7, 70, None, "Outerwear", None, "Nevada", "No", None, "Annually"),
    (8, 71, "Female", "Clothing", 1000.0, "Nevada", "true", 5, "Every 3 Months"),
    (None, 17, "Male", "Clothing", 80.0, "Montana", "No", 1, "Quarterly"),
    (None, None, "Male", "Clothing", 90.0, "Idaho", "No", 1, None),
]


def make_purchases(spark: SparkSession, rows, rating: float = 3.7):
    """Full 22-column purchase rows from the short edge tuples.

    Text columns not given are ``x``; rows 1 and 2 share every value.
    """
    full = []
    for i, (cid, age, gender, cat, amt, loc, sub, prev, freq) in enumerate(rows):
        pid = 100 if i < 2 else 100 + i
        full.append(
            {
                "purchase_id": pid,
                "customer_id": cid,
                "age": age,
                "gender": gender,
                "item_purchased": "x",
                "category": cat,
                "purchase_amount": amt,
                "location": loc,
                "size": "x",
                "color": "x",
                "season": "x",
                "review_rating": rating,
                "subscription_status": sub,
                "payment_method": "x",
                "shipping_type": "x",
                "discount_applied": "x",
                "promo_code_used": "x",
                "previous_purchases": prev,
                "preferred_payment_method": "x",
                "frequency_of_purchases": freq,
                "purchased_at": T0,
                "ingested_at": T0,
            }
        )
    return spark.createDataFrame([tuple(r[c] for c in PURCHASE_COLUMNS) for r in full], PURCHASE_SCHEMA)
