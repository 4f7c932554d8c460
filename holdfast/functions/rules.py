"""Rule-based contact baselines. A null input never causes a customer to be flagged."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.spec import MONTH_TO_MONTH

CONTRACT_RULE = "rule_month_to_month"
RULE_COLUMNS = ("contract", "tenure_in_months")


def month_to_month() -> Column:
    """Flag customers on a month-to-month contract. This is the baseline a model must beat."""
    return F.col("contract").eqNullSafe(MONTH_TO_MONTH)


def short_tenure(months: int) -> Column:
    return F.coalesce(F.col("tenure_in_months") < months, F.lit(False))


def baseline_rules(months: int = 6) -> dict[str, Column]:
    """Return the four baselines shown in every report. The majority class is always assumed to be non-churn."""
    return {
        "majority_class": F.lit(False),
        "flag_everyone": F.lit(True),
        CONTRACT_RULE: month_to_month(),
        f"rule_tenure_lt_{months}m": short_tenure(months),
    }
