"""Reason codes that explain to retention agents why a scorecard flagged a customer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.errors import SettingsError
from holdfast.functions.expressions import typed_literal, quoted, sql_literal
from holdfast.models.classifiers import LinearClassifier
from holdfast.spec import TableSpec

# A constant term differs from its mean only by floating-point error and should not be reported as a reason.
NEGLIGIBLE_LOG_ODDS = 1e-9


def top_reason_codes(
    scorecard: LinearClassifier,
    customers_df: DataFrame,
    reference_df: DataFrame,
    spec: TableSpec,
    n_reasons: int,
) -> DataFrame:
    """Return the features that raise each customer's log odds the most, relative to the ``reference_df`` mean.

    The output has the key, ``reason_rank``, ``feature``, its ``category`` or ``number``, and ``added_log_odds``.
    The margin is additive across features, so the attribution is exact. Reasons are ranked within each row,
    with ties broken by feature name, so only the reference aggregation requires a shuffle.
    """
    if n_reasons < 1:
        raise SettingsError(f"ask for at least one reason, not {n_reasons}")
    feature_names = sorted(spec.features)
    mean_aggs = (
        F.avg(F.get("_terms", position)) for position in range(len(feature_names))
    )
    means = (
        scorecard.with_terms(reference_df, feature_names, "_terms")
        .agg(*mean_aggs)
        .first()
    )
    # Negate the contributions so an ascending sort puts the largest first and breaks ties by feature name.
    sort_keys_sql = ", ".join(
        f"struct({sql_literal(mean or 0.0)} - _terms[{position}] AS shortfall, {position} AS position)"
        for position, mean in enumerate(means)
    )
    ranked_reasons = F.posexplode(
        F.expr(f"slice(sort_array(array({sort_keys_sql})), 1, {n_reasons})")
    )

    def build_feature_value_sql(features: tuple[str, ...], dtype: str) -> str:
        cases = " ".join(
            f"WHEN {feature_names.index(name)} THEN {quoted(name)}" for name in features
        )
        return f"{dtype}({f'CASE _reason.position {cases} END' if cases else 'NULL'})"

    return (
        scorecard.with_terms(customers_df, feature_names, "_terms")
        .select(spec.key, *feature_names, ranked_reasons.alias("_rank", "_reason"))
        .filter(-F.col("_reason.shortfall") > NEGLIGIBLE_LOG_ODDS)
        .select(
            spec.key,
            F.expr("_rank + 1 AS reason_rank"),
            F.get(
                typed_literal(feature_names, "array<string>"), "_reason.position"
            ).alias("feature"),
            F.expr(build_feature_value_sql(spec.categorical, "string")).alias(
                "category"
            ),
            F.expr(build_feature_value_sql(spec.numeric, "double")).alias("number"),
            F.expr("-_reason.shortfall AS added_log_odds"),
        )
    )
