"""The customer table schema: types, column roles, null fill values and validation rules for scoring requests.

Loading, training and scoring all share this definition, so a model sees the same features for a customer
regardless of which reader loaded the row.
"""

from __future__ import annotations

from dataclasses import dataclass

from holdfast.errors import LeakageError, SettingsError

NUMBER_TYPES = ("int", "double")


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``fill`` replaces nulls in stored data. ``default`` is used when a scoring request omits the
    field; a feature without a default is required. ``allowed``, ``low`` and ``high`` (inclusive)
    constrain scoring requests only.
    """

    name: str
    dtype: str = "string"
    fill: str | None = None
    default: str | float | None = None
    allowed: tuple[str, ...] = ()
    low: float | None = None
    high: float | None = None

    def __post_init__(self) -> None:
        if self.dtype not in ("string", *NUMBER_TYPES):
            raise SettingsError(
                f"{self.name}: the type must be string, int or double, not {self.dtype!r}"
            )
        if self.fill is not None and not isinstance(self.fill, str):
            raise SettingsError(
                f"{self.name}: a fill must be text, not {self.fill!r} (in YAML, put Yes and No in quotes)"
            )

    @property
    def is_number(self) -> bool:
        return self.dtype in NUMBER_TYPES


@dataclass(frozen=True)
class TableSpec:
    """The schema and column roles of a table with one row per customer."""

    fields: tuple[Field, ...]
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    banned: tuple[str, ...]
    outcome: tuple[str, ...] = ()
    key: str = "customer_id"
    status: str = "customer_status"
    churned: str = "Churned"
    stayed: str = "Stayed"
    joined: str = "Joined"
    boolean_labels: tuple[str, str] = ("Yes", "No")

    def __post_init__(self) -> None:
        if not self.banned:
            raise SettingsError("the list of banned features must not be empty")
        if leaky_features := {*self.banned, *self.outcome, self.key, self.status} & set(
            self.model_features
        ):
            raise LeakageError(
                f"key, outcome or banned columns cannot be features: {sorted(leaky_features)}"
            )
        if duplicates := {
            name for name in self.model_features if self.model_features.count(name) > 1
        }:
            raise SettingsError(
                f"features are either numeric or categorical, once: {sorted(duplicates)}"
            )
        if unknown_columns := {self.key, self.status, *self.model_features} - set(
            self.columns
        ):
            raise SettingsError(f"not columns of the table: {sorted(unknown_columns)}")
        if not all(
            isinstance(label, str) for label in (*self.boolean_labels, *self.statuses)
        ):
            raise SettingsError(
                "statuses and boolean labels must be text (in YAML, put Yes and No in quotes)"
            )

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(field.name for field in self.fields)

    @property
    def statuses(self) -> tuple[str, str, str]:
        return self.churned, self.stayed, self.joined

    @property
    def model_features(self) -> tuple[str, ...]:
        """Feature names in model input order: numeric, then categorical."""
        return self.numeric + self.categorical

    @property
    def feature_fields(self) -> tuple[Field, ...]:
        return tuple(
            field for field in self.fields if field.name in self.model_features
        )

    @property
    def features(self) -> tuple[str, ...]:
        """Feature names in schema order."""
        return tuple(field.name for field in self.feature_fields)

    @property
    def fills(self) -> dict[str, str]:
        return {
            field.name: field.fill for field in self.fields if field.fill is not None
        }

    @property
    def types(self) -> dict[str, str]:
        return {field.name: field.dtype for field in self.fields}


YES_NO = ("Yes", "No")
MONTH_TO_MONTH = "Month-to-Month"

# The columns of a telecom provider's customer extract, in file order.
_SUBSCRIBER_FIELDS = (
    Field("customer_id"),
    Field("gender", default="Male", allowed=("Male", "Female")),
    Field("age", "int", low=18, high=120),
    Field("married", default="No", allowed=YES_NO),
    Field("state", default="Uttar Pradesh"),
    Field("number_of_referrals", "int", default=0, low=0, high=100),
    Field("tenure_in_months", "int", low=0, high=600),
    Field("value_deal", fill="None", default="None"),
    Field("phone_service", default="Yes", allowed=YES_NO),
    Field("multiple_lines", fill="No", default="No", allowed=YES_NO),
    Field("internet_service", default="Yes", allowed=YES_NO),
    Field("internet_type", fill="None", default="Fiber Optic"),
    Field("online_security", fill="No", default="No", allowed=YES_NO),
    Field("online_backup", fill="No", default="No", allowed=YES_NO),
    Field("device_protection_plan", fill="No", default="No", allowed=YES_NO),
    Field("premium_support", fill="No", default="No", allowed=YES_NO),
    Field("streaming_tv", fill="No", default="No", allowed=YES_NO),
    Field("streaming_movies", fill="No", default="No", allowed=YES_NO),
    Field("streaming_music", fill="No", default="No", allowed=YES_NO),
    Field("unlimited_data", fill="No", default="Yes", allowed=YES_NO),
    Field("contract", allowed=(MONTH_TO_MONTH, "One Year", "Two Year")),
    Field("paperless_billing", default="Yes", allowed=YES_NO),
    Field("payment_method", default="Credit Card"),
    Field("monthly_charge", "double", low=0, high=1000),
    Field("total_charges", "double", default=0, low=0),
    Field("total_refunds", "double", default=0, low=0),
    Field("total_extra_data_charges", "double", default=0, low=0),
    Field("total_long_distance_charges", "double", default=0, low=0),
    Field("total_revenue", "double", default=0, low=0),
    Field("customer_status"),
    Field("churn_category", fill="Others"),
    Field("churn_reason", fill="Others"),
)

# Only churners have a category and a reason, so either column would leak the label.
_OUTCOME_COLUMNS = ("churn_category", "churn_reason")
_NON_FEATURE_COLUMNS = ("customer_id", "customer_status", *_OUTCOME_COLUMNS)

SUBSCRIBERS = TableSpec(
    fields=_SUBSCRIBER_FIELDS,
    numeric=tuple(f.name for f in _SUBSCRIBER_FIELDS if f.is_number),
    categorical=tuple(
        f.name
        for f in _SUBSCRIBER_FIELDS
        if not f.is_number and f.name not in _NON_FEATURE_COLUMNS
    ),
    banned=("customer_id", *_OUTCOME_COLUMNS),
    outcome=_OUTCOME_COLUMNS,
)

# These columns are all null for customers without internet service.
INTERNET_SERVICE_COLUMNS = (
    "internet_type",
    "online_security",
    "online_backup",
    "device_protection_plan",
    "premium_support",
    "streaming_tv",
    "streaming_movies",
    "streaming_music",
    "unlimited_data",
)
