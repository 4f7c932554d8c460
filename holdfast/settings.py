"""User-configurable settings: costs, data splits, training limits and column roles."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from pathlib import Path
from typing import Any

from holdfast.errors import SettingsError
from holdfast.spec import SUBSCRIBERS, Field, TableSpec


@dataclass(frozen=True)
class Costs:
    """The cost of contacting a customer, and of missing one who churns (a false negative)."""

    contact: float = 1.0
    miss: float = 8.0

    def __post_init__(self) -> None:
        if not 0 <= self.contact < self.miss < math.inf:
            raise SettingsError(
                f"the miss cost ({self.miss}) must be above the contact cost ({self.contact}), and "
                "neither negative; otherwise contacting nobody always wins"
            )


@dataclass(frozen=True)
class Split:
    """Settings for splitting labelled customers into a test set, a tuning set and calibration folds.

    Training holds out ``tuning_share`` of the non-test rows for model and threshold selection. At 0, selection
    uses the test set, which leaves more training data but makes the reported cost optimistic.
    """

    test_share: float = 0.2
    seed: int = 42
    stratify: bool = True
    folds: int = 5
    tuning_share: float = 0.0

    def __post_init__(self) -> None:
        if not 0 < self.test_share < 1:
            raise SettingsError(
                f"the test share must lie between 0 and 1, not {self.test_share}"
            )
        if not 0 <= self.tuning_share < 1:
            raise SettingsError(
                f"the tuning share must be at least 0 and below 1, not {self.tuning_share}"
            )
        if self.folds < 2:
            raise SettingsError(
                f"calibration needs at least two folds, not {self.folds}"
            )


@dataclass(frozen=True)
class Fitting:
    """Resource limits for training.

    Each fit caches its own copy of the training data, and at most ``max_concurrent`` candidates or folds run at once.
    If ``max_fit_rows`` is set, models train on a seeded, stratified sample of that size; by default they
    use all training rows. Every row is scored either way.
    """

    max_concurrent: int = 5
    max_fit_rows: int | None = None

    def __post_init__(self) -> None:
        if self.max_concurrent < 1 or (
            self.max_fit_rows is not None and self.max_fit_rows < 1
        ):
            raise SettingsError(
                f"training needs at least one fit at a time and one row, not {self}"
            )


@dataclass(frozen=True)
class Settings:
    """The complete configuration of a run, saved with each trained model."""

    spec: TableSpec = SUBSCRIBERS
    costs: Costs = Costs()
    split: Split = Split()
    fitting: Fitting = Fitting()

    def to_json(self) -> str:
        return json.dumps(asdict(self), sort_keys=True)

    @classmethod
    def from_mapping(cls, overrides: Mapping[str, Any]) -> Settings:
        """Apply ``overrides`` to the defaults. The ``fills`` key sets per-column null fill values."""
        remaining = dict(overrides)
        try:
            spec = _build_table_spec(
                remaining.pop("spec", {}), remaining.pop("fills", {})
            )
            section_types = {"costs": Costs, "split": Split, "fitting": Fitting}
            sections = {
                name: section_type(**remaining.pop(name, {}))
                for name, section_type in section_types.items()
            }
            return cls(spec, **sections, **remaining)
        except TypeError as error:
            raise SettingsError(f"unknown or mistyped setting: {error}") from error

    @classmethod
    def from_file(cls, path: str | Path) -> Settings:
        """Load settings from a JSON file, or a YAML file if PyYAML is installed."""
        if not Path(path).is_file():
            raise SettingsError(f"there is no settings file {path}")
        text = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return cls.from_mapping(json.loads(text))
        try:
            import yaml
        except ImportError as error:
            raise SettingsError(
                f"reading {path} needs PyYAML; install it or use a .json file"
            ) from error
        return cls.from_mapping(yaml.safe_load(text) or {})


DEFAULTS = Settings()


def _lists_to_tuples(values: Mapping[str, Any]) -> dict[str, Any]:
    return {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in values.items()
    }


def _build_table_spec(
    overrides: Mapping[str, Any], fills: Mapping[str, Any]
) -> TableSpec:
    fields = [
        Field(**_lists_to_tuples(entry)) for entry in overrides.get("fields", ())
    ] or SUBSCRIBERS.fields
    if unknown_columns := set(fills) - {field.name for field in fields}:
        raise SettingsError(
            f"fills for columns that the table lacks: {sorted(unknown_columns)}"
        )
    updated_fields = tuple(
        replace(field, fill=fills.get(field.name, field.fill)) for field in fields
    )
    return replace(
        SUBSCRIBERS, **_lists_to_tuples(overrides) | {"fields": updated_fields}
    )
