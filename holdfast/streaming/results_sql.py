"""DuckDB SQL for the expected output of each streaming job after all input has been processed."""

from holdfast.plans.evaluation_sql import SCORED_CTES
from holdfast.plans.loading_sql import CSV_INGEST, FILL_DEFAULTS, PRODUCTION_UPSERT
from holdfast.plans.profiling_sql import churn_rate_by_contract
from holdfast.plans.scoring_sql import (
    RESPONSE_COLUMNS,
    SCORED_REQUEST_CTES,
    flagged_customers_query,
)

STREAM_SCORING = f"""{SCORED_REQUEST_CTES}
SELECT request_id, probability IS NOT NULL AS accepted, {RESPONSE_COLUMNS} FROM requests LEFT JOIN decided USING (request_id)
"""

STREAM_REQUEST_MONITOR = f"""{SCORED_REQUEST_CTES}
SELECT sent_at::DATE AS sent_date, caller, count(*) AS n_requests, count(*) - count(probability) AS n_rejected,
       count(*) FILTER (will_churn) AS n_flagged,
       count(*) FILTER (will_churn != rule_baseline_would_flag) AS n_disagree, avg(probability) AS mean_probability
FROM requests LEFT JOIN decided USING (request_id) GROUP BY ALL
"""

STREAM_LOAD_CHECK = f"""
SELECT file_name, count(line_no) - count(problem) AS n_rows, count(problem) AS n_malformed,
       count(DISTINCT customer_id) AS n_customers,
       CASE WHEN n_customers != n_rows THEN 'not_unique' WHEN n_rows < 50 THEN 'too_few_rows' ELSE 'ok' END AS verdict
FROM (SELECT DISTINCT file_name FROM extract_lines) LEFT JOIN ({CSV_INGEST}) USING (file_name) GROUP BY file_name
"""

STREAM_PRODUCTION_UPSERT = PRODUCTION_UPSERT

STREAM_CHURN_RATE = churn_rate_by_contract(f"({PRODUCTION_UPSERT})")

STREAM_CONTACT_LIST = f"""
SELECT customer_id, update_id, mean AS churn_probability,
       customer_id NOT IN (SELECT customer_id FROM {flagged_customers_query(f"({FILL_DEFAULTS})")}) AS newly_listed
FROM {flagged_customers_query(f"({PRODUCTION_UPSERT})")}
"""

STREAM_THRESHOLD_CURVE = f"""{SCORED_CTES}
SELECT model_name, step, threshold, contacted, missed, expected_cost, is_optimal FROM curve
"""
