"""Subscriber retention analytics on Spark: loading, auditing, modelling, threshold selection and scoring."""

from holdfast.errors import (
    DataQualityError,
    LeakageError,
    ModelNotFoundError,
    SchemaError,
    SettingsError,
    SizeLimitError,
)
from holdfast.settings import Costs, Fitting, Settings, Split
from holdfast.spec import SUBSCRIBERS, Field, TableSpec

__version__ = "0.1.0"

__all__ = [
    "SUBSCRIBERS",
    "Costs",
    "DataQualityError",
    "Field",
    "Fitting",
    "LeakageError",
    "ModelNotFoundError",
    "SchemaError",
    "Settings",
    "SettingsError",
    "SizeLimitError",
    "Split",
    "TableSpec",
]
