"""Classification and cost metrics for contact decisions, derived from four counts."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.numbers import safe_divide, round_for_report
from holdfast.settings import Costs

CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1", "flagged_share")


def class_count_aggs() -> list[Column]:
    """Return aggregates that count labelled rows (``n_rows``) and churners (``n_positive``)."""
    return [F.expr("count(*) AS n_rows"), F.expr("count_if(label = 1) AS n_positive")]


def flag_count_aggs(flag: Column, prefix: str = "") -> list[Column]:
    """Return aggregates that count rows matching ``flag`` (``contacted``) and true positives (``caught``)."""
    is_true_positive = flag & F.expr("label = 1")
    return [
        F.count_if(flag).alias(f"{prefix}contacted"),
        F.count_if(is_true_positive).alias(f"{prefix}caught"),
    ]


@dataclass(frozen=True, eq=False)
class ContactMetrics:
    """Confusion matrix metrics for contact decisions.

    ``rows`` counts all customers, ``positives`` churners, ``contacted`` predicted positives and ``caught``
    true positives. A metric is 0 when its denominator is 0.
    """

    rows: Column
    positives: Column
    contacted: Column
    caught: Column

    @classmethod
    def of(cls, prefix: str = "") -> ContactMetrics:
        """Build from the output columns of ``class_count_aggs`` and of ``flag_count_aggs`` with this ``prefix``."""
        return cls(
            *map(
                F.col, ("n_rows", "n_positive", f"{prefix}contacted", f"{prefix}caught")
            )
        )

    @property
    def missed(self) -> Column:
        return self.positives - self.caught

    @property
    def left_alone(self) -> ContactMetrics:
        """Metrics for the negative class, where an uncontacted customer is predicted not to churn."""
        predicted_negatives = self.rows - self.contacted
        return ContactMetrics(
            self.rows,
            self.rows - self.positives,
            predicted_negatives,
            predicted_negatives - self.missed,
        )

    @property
    def accuracy(self) -> Column:
        return safe_divide(self.caught + self.left_alone.caught, self.rows)

    @property
    def precision(self) -> Column:
        return safe_divide(self.caught, self.contacted)

    @property
    def recall(self) -> Column:
        return safe_divide(self.caught, self.positives)

    @property
    def f1(self) -> Column:
        return safe_divide(2 * self.caught, self.contacted + self.positives)

    @property
    def flagged_share(self) -> Column:
        return safe_divide(self.contacted, self.rows)

    def cost(self, costs: Costs) -> Column:
        """Return the total cost of all contacts and missed churners."""
        # Scale the costs to integers so that mathematically equal totals also compare equal as doubles.
        unit_costs = [
            Fraction(str(unit_cost)) for unit_cost in (costs.contact, costs.miss)
        ]
        scale = math.lcm(*(unit_cost.denominator for unit_cost in unit_costs))
        contact_cost, miss_cost = (float(unit_cost * scale) for unit_cost in unit_costs)
        return (self.contacted * contact_cost + self.missed * miss_cost) / float(scale)

    def report(self, *metric_names: str, prefix: str = "") -> list[Column]:
        """Return the named metrics as rounded report columns."""
        return [
            round_for_report(getattr(self, name)).alias(prefix + name)
            for name in metric_names
        ]
