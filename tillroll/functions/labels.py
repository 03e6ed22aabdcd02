"""Business labels derived from single purchase columns.

All of them are plain ``CASE WHEN`` expressions, so they stay inside
whole-stage code generation and cost nothing extra at scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the demographic breakdowns: (label, lowest age, highest age),
# both ends inclusive.  Every other age, and a missing one, is "Other".
AGE_BANDS = [("18-25", 18, 25), ("26-35", 26, 35), ("36-50", 36, 50), ("51-70", 51, 70)]
OTHER_AGE = "Other"

# Purchase-frequency segments, matched on the lower-cased frequency text.
HIGH_FREQUENCY = ["weekly", "bi-weekly"]
MEDIUM_FREQUENCY = ["fortnightly", "monthly"]

# Tenure thresholds on previous purchases.
LOYAL_FROM = 40
ESTABLISHED_FROM = 20

# Churn-risk tiers, matched on the lower-cased frequency text, and the
# previous-purchase count below which a high-risk profile counts as churned.
HIGH_RISK = ["annually"]
MEDIUM_RISK = ["every 3 months", "quarterly"]
CHURN_BELOW_PURCHASES = 10


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def yes_flag(c) -> Column:
    """1 when the lower-cased text is exactly ``yes``, else 0 (NULL gives 0)."""
    return F.when(F.lower(_col(c)) == F.lit("yes"), F.lit(1)).otherwise(F.lit(0))


def age_group(c="age") -> Column:
    """Age band label; ages outside every band, or NULL, give ``Other``."""
    age = _col(c)
    expr = None
    for label, low, high in AGE_BANDS:
        cond = age.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(OTHER_AGE))


def freq_segment(c="frequency_of_purchases", high=None, medium=None) -> Column:
    """High / Medium / Low Frequency from the lower-cased frequency text.

    The text is not trimmed, so ``bi weekly`` or a padded value is Low.
    """
    low_text = F.lower(_col(c))
    return (
        F.when(low_text.isin(high or HIGH_FREQUENCY), F.lit("High Frequency"))
        .when(low_text.isin(medium or MEDIUM_FREQUENCY), F.lit("Medium Frequency"))
        .otherwise(F.lit("Low Frequency"))
    )


def tenure_segment(c="previous_purchases") -> Column:
    """Loyal (40 or more), Established (20 to 39), otherwise or NULL New."""
    prev = _col(c)
    return (
        F.when(prev >= LOYAL_FROM, F.lit("Loyal"))
        .when(prev >= ESTABLISHED_FROM, F.lit("Established"))
        .otherwise(F.lit("New"))
    )


def churn_risk(c="frequency_of_purchases") -> Column:
    """High / Medium / Low Risk from the lower-cased frequency text."""
    low_text = F.lower(_col(c))
    return (
        F.when(low_text.isin(HIGH_RISK), F.lit("High Risk"))
        .when(low_text.isin(MEDIUM_RISK), F.lit("Medium Risk"))
        .otherwise(F.lit("Low Risk"))
    )


def churn_flag(risk: Column, prev="previous_purchases") -> Column:
    """1 for a high-risk profile with fewer than ten previous purchases."""
    return F.when(
        (risk == F.lit("High Risk")) & (_col(prev) < CHURN_BELOW_PURCHASES), F.lit(1)
    ).otherwise(F.lit(0))


def plain_name(c) -> Column:
    """A name in lower case, without white space at its ends."""
    return F.lower(F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r")))
