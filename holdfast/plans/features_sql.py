"""DuckDB reference queries for the feature jobs, except the random splits, which have no unique expected result."""

from holdfast.plans.common_sql import (
    IS_CHURNED,
    COMPLETE_CUSTOMERS,
    IS_COMPLETE,
    IS_JOINED,
    IS_LABELLED,
    SPEC,
    conform_feature,
    render_each,
    union_each,
    violates_schema,
)

_VIOLATIONS = ", ".join(
    f"CASE WHEN {violates_schema(name, 'd')} THEN '{name}' END"
    for name in sorted(SPEC.features)
)

COERCE_SCHEMA = f"""
SELECT customer_id, {", ".join(f"{conform_feature(name, 'd')} AS {name}" for name in SPEC.model_features)},
       concat_ws(',', {_VIOLATIONS}) AS bad_columns
FROM subscriber_dump d
"""

INFERENCE_FRAME = (
    f"SELECT * EXCLUDE (bad_columns) FROM ({COERCE_SCHEMA}) WHERE {IS_COMPLETE}"
)

TRAINING_FRAME = f"""
SELECT customer_id, {render_each("@::DOUBLE AS @", SPEC.numeric)}, {render_each("@", SPEC.categorical)}, ({IS_CHURNED})::INT AS label
FROM {COMPLETE_CUSTOMERS} WHERE {IS_LABELLED}
"""

CLASS_WEIGHTS = f"""
SELECT customer_id, ({IS_CHURNED})::INT AS label,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY customer_status)) AS weight
FROM subscribers WHERE {IS_LABELLED}
"""

_PREPROCESSING_CTES = f"""
WITH customers AS (SELECT *, {IS_LABELLED} AS trains FROM {COMPLETE_CUSTOMERS} WHERE {IS_LABELLED} OR {IS_JOINED}),
numbers AS ({union_each("SELECT customer_id, trains, '@' AS feature, @::DOUBLE AS x FROM customers", SPEC.numeric)}),
scaled AS (
    SELECT customer_id, trains, feature, (x - center) / spread AS value
    FROM numbers JOIN (SELECT feature, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
                       FROM numbers WHERE trains GROUP BY feature) USING (feature)
),
texts AS ({union_each("SELECT customer_id, trains, '@' AS feature, @ AS category FROM customers", SPEC.categorical)}),
vocabulary AS (
    SELECT feature, category, row_number() OVER (PARTITION BY feature ORDER BY category)::INT - 1 AS code,
           row_number() OVER (ORDER BY list_position({list(SPEC.categorical)}, feature), category)::INT - 1 AS slot
    FROM texts WHERE trains GROUP BY feature, category
),
coded AS (SELECT * FROM texts LEFT JOIN vocabulary USING (feature, category))
"""

STANDARDIZE = f"""{_PREPROCESSING_CTES}
SELECT customer_id, {render_each("max(value) FILTER (feature = '@') AS @", SPEC.numeric)} FROM scaled GROUP BY customer_id
"""

ONE_HOT = f"""{_PREPROCESSING_CTES}
SELECT customer_id, (SELECT count(*) FROM vocabulary)::INT AS n_slots,
       coalesce(list(slot ORDER BY slot) FILTER (slot IS NOT NULL), []) AS hot_slots
FROM coded GROUP BY customer_id
"""

ORDINAL_ENCODE = f"""{_PREPROCESSING_CTES}
SELECT customer_id, {render_each("max(code) FILTER (feature = '@') AS @", SPEC.categorical)}
FROM coded GROUP BY customer_id HAVING count(code) = count(*)
"""

FEATURE_MATRIX = f"""{_PREPROCESSING_CTES}
SELECT customer_id, list_position({list(SPEC.numeric)}, feature) - 1 AS slot, feature, value
FROM scaled WHERE NOT trains
UNION ALL
SELECT customer_id, slot + {len(SPEC.numeric)}, feature, 1 FROM coded WHERE NOT trains AND slot IS NOT NULL
"""
