import json
from dataclasses import replace

import pytest

from holdfast import SUBSCRIBERS, Costs, LeakageError, Settings, SettingsError, Split


def test_subscriber_spec_has_expected_column_roles():
    assert (
        len(SUBSCRIBERS.columns),
        len(SUBSCRIBERS.numeric),
        len(SUBSCRIBERS.categorical),
    ) == (32, 9, 19)
    assert (
        sorted(SUBSCRIBERS.fills.values()) == ["No"] * 9 + ["None"] * 2 + ["Others"] * 2
    )
    required = [
        field.name for field in SUBSCRIBERS.feature_fields if field.default is None
    ]
    assert required == ["age", "tenure_in_months", "contract", "monthly_charge"]


@pytest.mark.parametrize(
    "column", ["customer_id", "churn_category", "churn_reason", "customer_status"]
)
def test_rejects_key_and_outcome_columns_as_features(column):
    with pytest.raises(LeakageError, match=column):
        replace(SUBSCRIBERS, categorical=("contract", column), banned=("state",))


@pytest.mark.parametrize(
    "values",
    [
        {"costs": {"contact": 5, "miss": 1}},
        {"costs": {"contact": 8, "miss": 8}},
        {"costs": {"miss": float("nan")}},
        {"spec": {"banned": []}},
        {"spec": {"banned": ["age"]}},
        {"spec": {"categorical": ["age"]}},
        {"spec": {"numeric": ["shoe_size"]}},
        {"fills": {"multiple_lines": False}},
        {"fills": {"shoe_size": "None"}},
        {"split": {"test_share": 1}},
        {"split": {"folds": 1}},
        {"cost": {"miss": 4}},
    ],
    ids=json.dumps,
)
def test_rejects_invalid_settings(values):
    with pytest.raises(SettingsError):
        Settings.from_mapping(values)


def test_settings_round_trip_through_json():
    settings = Settings(
        replace(SUBSCRIBERS, numeric=("age",)), Costs(2, 30), Split(0.3, 7, False, 3)
    )
    assert Settings.from_mapping(json.loads(settings.to_json())) == settings


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text('costs: {miss: 12}\nfills: {value_deal: "No deal"}\n')
    settings = Settings.from_file(path)
    assert (settings.costs, settings.split) == (Costs(1, 12), Split())
    assert settings.spec.fills == SUBSCRIBERS.fills | {"value_deal": "No deal"}


def test_rejects_unquoted_yaml_no_as_fill_value(tmp_path):
    path = tmp_path / "settings.yaml"
    path.write_text("fills: {multiple_lines: No}\n")
    with pytest.raises(SettingsError, match="multiple_lines"):
        Settings.from_file(path)
