import json
from dataclasses import replace

import pytest

from holdfast import SUBSCRIBERS
from holdfast.operators.requests import validate_requests
from holdfast.streaming.requests import stream_scoring

VALID_PAYLOAD = {
    "age": 40,
    "tenure_in_months": 5,
    "contract": "Month-to-Month",
    "monthly_charge": 70,
}
MALFORMED_BODY_ERROR = {"body": "malformed"}


def body(**overrides) -> str:
    return json.dumps(VALID_PAYLOAD | overrides)


def body_with_json_member(member: str) -> str:
    return f"{body()[:-1]}, {member}}}"


def validate_bodies(spark, bodies, spec=SUBSCRIBERS):
    return validate_requests(
        spark.createDataFrame([(text,) for text in bodies], "body string"), spec
    )


# Synthetic request bodies, most intentionally invalid, mapped to their expected validation errors.
VALIDATION_CASES = {
    body(): {},
    body(age="44", monthly_charge="61.25", tenure_in_months=52.0): {},
    body(age=18, tenure_in_months=600, monthly_charge=1000, total_revenue=1e300): {},
    body(state="12", value_deal="true", internet_type="null", payment_method='"[{'): {},
    body(Age=3, trace={"age": 3, "note": None}): {},
    body_with_json_member('"age": 4.1e1'): {},
    body_with_json_member('"married": null, "married": "Yes"'): {},
    body_with_json_member('"age": 3'): {"age": "value"},
    body(contract="Weekly", married="yes"): {"contract": "value", "married": "value"},
    body(age=7, monthly_charge=1000.01): {"age": "value", "monthly_charge": "value"},
    body(age=10**30, total_refunds=-0.01): {"age": "value", "total_refunds": "value"},
    body(age=40.5, monthly_charge="7e1"): {"age": "type", "monthly_charge": "type"},
    body(state=12, gender=["Male"]): {"state": "type", "gender": "type"},
    **{
        body(**{name: True}): {name: "type"}
        for name in ("total_charges", "value_deal", "married")
    },
    body(age=None, internet_type=None): {"age": "type", "internet_type": "type"},
    body_with_json_member('"total_revenue": 1e999'): {"total_revenue": "type"},
    body_with_json_member('"state": -1e999'): {"state": "type"},
    body_with_json_member('"state": {"a": 1, "a": 2}'): {"state": "type"},
    "{}": dict.fromkeys(VALID_PAYLOAD, "missing"),
    **dict.fromkeys(
        [None, "", "null", "[]", f"[{body()}]", body()[:-1], body() + "]", body() * 2],
        MALFORMED_BODY_ERROR,
    ),
    **dict.fromkeys(
        [f"{body()},{body()}", body().replace('"', "'")], MALFORMED_BODY_ERROR
    ),
    **dict.fromkeys(
        [body(age=float("nan")), body_with_json_member("")], MALFORMED_BODY_ERROR
    ),
}


def test_reports_all_validation_errors_per_request(spark):
    assert {
        row.body: dict(row.problems)
        for row in validate_bodies(spark, VALIDATION_CASES).collect()
    } == VALIDATION_CASES


def test_missing_fields_use_request_defaults_instead_of_null_fills(spark):
    (record,) = validate_bodies(spark, [body(state=" Sélvane", age="44")]).collect()
    assert (record.internet_type, record.unlimited_data, record.total_revenue) == (
        "Fiber Optic",
        "Yes",
        0.0,
    )
    assert (record.state, record.age, record.n_defaulted) == (" Sélvane", 44, 23)


def test_string_field_rejects_number_matching_an_allowed_value(spark):
    fields = tuple(
        replace(f, allowed=("12", "24")) if f.name == "contract" else f
        for f in SUBSCRIBERS.fields
    )
    rows = validate_bodies(
        spark,
        [body(contract="12"), body(contract=12)],
        replace(SUBSCRIBERS, fields=fields),
    ).collect()
    assert [dict(row.problems) for row in rows] == [{}, {"contract": "type"}]
