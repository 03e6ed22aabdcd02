"""Column expressions shared by several operators."""

from tillroll.functions.labels import (
    age_group,
    churn_risk,
    freq_segment,
    tenure_segment,
    yes_flag,
)
from tillroll.functions.ordering import ranked_desc, share_of_total

__all__ = [
    "age_group",
    "churn_risk",
    "freq_segment",
    "tenure_segment",
    "yes_flag",
    "ranked_desc",
    "share_of_total",
]
