"""Small edge-case tables that still satisfy their data contracts. All corruption is synthetic test data."""

import csv
import io
import json
import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa

from holdfast.spec import SUBSCRIBERS

# The last two strings sort differently by code point than by UTF-16 code unit.
EDGE_CASE_STRINGS = [
    "",
    " ",
    "None",
    "yes",
    "No ",
    "#1",
    'a,"b"\\',
    "l1\nl2",
    "l1\r\nl2",
    "l1\rl2",
    '"',
    "it's ${x}",
]
EDGE_CASE_STRINGS += ["\ufeffbom", "nul\x00", "Ａ", "\U0001f600"]
EDGE_CASE_NUMERIC_STRINGS = [
    " 41 ",
    "+41",
    "4.1e1",
    "41.",
    ".5",
    "",
    "NaN",
    "Infinity",
    "1e999",
    "12,50",
    "55d",
    "41\n",
    "٤١",
    ".",
]
EDGE_CASE_NUMBERS = [math.nan, math.inf, -math.inf, -0.0, 0.0, -12.5]
EDGE_CASE_SCORES = [
    None,
    math.nan,
    math.inf,
    -0.01,
    1.01,
    -0.0,
    0.0,
    1.0,
    0.5,
    0.29,
    0.57,
    0.58,
    math.nextafter(0.3, 0),
    5e-324,
]
EDGE_CASE_JSON_VALUES = [
    None,
    True,
    "",
    "Yes",
    "yes",
    "7",
    "7.0",
    "7.",
    "+7",
    " 7",
    "7e0",
]
EDGE_CASE_JSON_VALUES += [7, 7.5, 52.0, -1, 1e3, 1e30, [1], {"age": 3}]
EDGE_CASE_CSV_CELLS = [
    "",
    "1e3",
    "+1",
    "1.",
    ".5",
    " 1",
    "2147483648",
    "-2147483648",
    "-0",
    "007",
    "1.50",
    "NaN",
]
EDGE_CASE_CSV_CELLS += ['say "hi"', "a,b", "\\"]


def _inject_edge_cases(
    rng: random.Random,
    table: pa.Table,
    excluded_columns: tuple[str, ...],
    rate: float = 0.01,
) -> list[dict]:
    def sample_edge_case(field: pa.Field) -> object:
        if pa.types.is_string(field.type):
            return rng.choice(
                [
                    None,
                    *(
                        EDGE_CASE_NUMERIC_STRINGS
                        if field.name in SUBSCRIBERS.numeric
                        else EDGE_CASE_STRINGS
                    ),
                ]
            )
        if pa.types.is_floating(field.type):
            return rng.choice([None, *EDGE_CASE_NUMBERS])
        return (
            rng.choice([None, -3, 0, 999]) if pa.types.is_integer(field.type) else None
        )

    rows = table.to_pylist()
    for row in rows:
        row.update(
            {
                f.name: sample_edge_case(f)
                for f in table.schema
                if f.name not in excluded_columns and rng.random() < rate
            }
        )
    return rows


def _corrupt_subscribers(rng: random.Random, table: pa.Table) -> list[dict]:
    rows = _inject_edge_cases(rng, table, ("customer_id",))
    template_row = next(
        row for row in table.to_pylist() if row["customer_status"] == "Churned"
    ) | {"customer_status": "Stayed"}
    return rows + [
        template_row | {"customer_id": f"twin{text}{n}"}
        for text in EDGE_CASE_STRINGS
        for n in range(30)
    ]


def _corrupt_subscriber_dump(rng: random.Random, table: pa.Table) -> list[dict]:
    rows = _inject_edge_cases(rng, table, (), rate=0.04)
    rows += [rows[0] | {"age": text} for text in EDGE_CASE_NUMERIC_STRINGS]
    return rows + rng.sample(rows, 60) + [rows[5]] * 150


def _corrupt_subscriber_updates(rng: random.Random, table: pa.Table) -> list[dict]:
    rows = list(
        {
            row["update_id"]: row
            for row in _inject_edge_cases(
                rng, table, ("update_id", "changed_at"), rate=0.05
            )
        }.values()
    )
    same_timestamp_rows = [
        row | {"update_id": -row["update_id"], "contract": "Weekly"}
        for row in rows[:40]
    ]
    return rows + same_timestamp_rows + [rows[3]] * 100


def _corrupt_extract_lines(rng: random.Random, table: pa.Table) -> list[dict]:
    def replace_random_cell(line: str) -> str:
        cells = next(csv.reader([line]))
        cells[rng.randrange(1, len(cells))] = rng.choice(EDGE_CASE_CSV_CELLS)
        buffer = io.StringIO()
        csv.writer(
            buffer,
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
            lineterminator="",
        ).writerow(cells)
        return buffer.getvalue()

    def corrupt_line(line: str) -> str:
        pos = rng.randrange(len(line))
        return rng.choice(
            [
                line[:pos],
                line[:pos] + '"' + line[pos:],
                line + ",",
                f'"{line}"',
                " ",
                line + "\r",
            ]
        )

    rows = table.to_pylist()
    for row in rows:
        if "," in row["raw_line"] and rng.random() < 0.4:
            row["raw_line"] = rng.choice(
                [
                    replace_random_cell,
                    replace_random_cell,
                    replace_random_cell,
                    corrupt_line,
                ]
            )(row["raw_line"])
    return rows + [{"file_name": "blank.csv", "line_no": 2, "raw_line": ""}]


def _corrupt_scoring_requests(rng: random.Random, table: pa.Table) -> list[dict]:
    valid_payload = {
        "age": 40,
        "tenure_in_months": 5,
        "contract": "Month-to-Month",
        "monthly_charge": 70,
    }
    text = json.dumps(valid_payload)
    field_names = (
        "age",
        "monthly_charge",
        "total_refunds",
        "number_of_referrals",
        "married",
        "state",
        "contract",
        "Age",
    )
    bodies = [
        json.dumps(valid_payload | {name: value})
        for name in field_names
        for value in EDGE_CASE_JSON_VALUES
    ]
    bodies += [
        json.dumps(valid_payload | {"state": state}) for state in EDGE_CASE_STRINGS
    ]
    bodies += [
        f"{text} x",
        text * 2,
        f"{text},{text}",
        f"[{text}]",
        f"{text}]}}",
        f" \n{text}\t",
    ]
    bodies += [
        '{"age": 3, ' + text[1:],
        text[:-1] + ', "age": 3}',
        text[:-1] + ', "age": null}',
    ]
    bodies += [text.replace('"', "'"), "{}", "null", "7", '"x"']
    bodies += [
        text.replace("age", "\\u0061ge"),
        text[:-1] + ', "x": {"y": 1, "y": 2}, "damage": "x", "body": 1}',
    ]
    envelope = {"caller": None, "sent_at": datetime(2026, 7, 31, 23, 59, 59, 999999)}
    rows = [
        envelope | {"request_id": -n, "batch_id": -(n // 7) or None, "body": body}
        for n, body in enumerate(bodies)
    ]
    return table.to_pylist() + rows + [rows[13]] * 200 + [rows[0]] * 3


def _corrupt_holdout_scores(rng: random.Random, table: pa.Table) -> list[dict]:
    rows = _inject_edge_cases(rng, table, ("model_name", "scored_at"), rate=0.03)
    rows += [
        row | {"score": rng.choice(EDGE_CASE_SCORES)} for row in rng.sample(rows, 300)
    ]
    overrides_by_model = {
        "only churners": {"customer_status": "Churned"},
        "only stayers": {"customer_status": "Stayed", "contract": "Two Year"},
        "constant": {"score": 0.5},
        "unusable": {"score": math.nan},
        "january": {"scored_at": datetime(2026, 1, 31, 23, 59, 59)},
        "may": {"scored_at": datetime(2026, 5, 1)},
    }
    extra_rows = [
        row | overrides | {"model_name": name}
        for name, overrides in overrides_by_model.items()
        for row in rng.sample(rows, 40)
    ]
    return rows + extra_rows


def _corrupt_model_terms(rng: random.Random, table: pa.Table) -> list[dict]:
    rows = table.to_pylist()
    for row in rows:
        if row["feature"] == "number_of_referrals":
            row["spread"] = 0.0
        elif row["feature"] == "total_refunds" or rng.random() < 0.02:
            row[rng.choice(["center", "spread", "weight"])] = rng.choice(
                [math.nan, math.inf]
            )
    extra_terms = [("shoe_size", None), ("churn_reason", "Others"), ("gender", None)]
    extra_terms += [("state", text) for text in EDGE_CASE_STRINGS[::2]]
    intercepts = [row for row in table.to_pylist() if row["feature"] == "intercept"]
    rows += [
        row | {"feature": name, "category": value, "weight": 0.7}
        for row in intercepts
        for name, value in extra_terms
    ]
    return rows


def _corrupt_model_knots(rng: random.Random, table: pa.Table) -> list[dict]:
    rows = table.to_pylist()
    serving_bundle_id = max(row["bundle_id"] for row in rows)
    extra_knots = [(1, math.inf, 0.0), (2, 0.123, math.nan), (9, 1.0, 0.3)]
    return rows + [
        {"bundle_id": serving_bundle_id, "fold": fold, "margin": x, "probability": y}
        for fold, x, y in extra_knots
    ]


_CORRUPTORS_BY_TABLE = {
    "subscribers": _corrupt_subscribers,
    "subscriber_dump": _corrupt_subscriber_dump,
    "subscriber_updates": _corrupt_subscriber_updates,
    "extract_lines": _corrupt_extract_lines,
    "scoring_requests": _corrupt_scoring_requests,
    "holdout_scores": _corrupt_holdout_scores,
    "what_if_scenarios": lambda rng, table: _inject_edge_cases(
        rng, table, ("scenario_id",), rate=0.15
    ),
    "model_bundles": lambda rng, table: table.to_pylist(),
    "model_terms": _corrupt_model_terms,
    "model_knots": _corrupt_model_knots,
}
