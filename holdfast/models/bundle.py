"""A deployable model bundle: a classifier with its name, decision threshold and settings."""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.errors import ModelNotFoundError, SchemaError
from holdfast.functions.expressions import pushdown_barrier, literal_dataframe
from holdfast.functions.rules import month_to_month
from holdfast.functions.schemas import require_columns, schema_ddl
from holdfast.models.classifiers import PROBABILITY, Classifier, load_classifier
from holdfast.settings import DEFAULTS, Settings
from holdfast.sources.folder import ResultStore

DECISION_COLUMNS = (
    PROBABILITY,
    "will_churn",
    "threshold",
    "model_name",
    "rule_baseline_would_flag",
)

_WIDEN_TO_DOUBLE = ("tinyint", "smallint", "int", "bigint", "float")
_MODEL_CARD_TYPES = {
    "model_name": "string",
    "threshold": "double",
    "settings": "string",
    "features": "array<string>",
    "feature_types": "map<string, string>",
    "spark_version": "string",
}


@dataclass(frozen=True, eq=False)
class ModelBundle:
    name: str
    threshold: float
    classifier: Classifier
    settings: Settings = DEFAULTS

    @property
    def feature_types(self) -> dict[str, str]:
        """Ordered mapping of feature names to the Spark SQL types used in training."""
        spec = self.settings.spec
        return dict.fromkeys(spec.numeric, "double") | dict.fromkeys(
            spec.categorical, "string"
        )

    def check_input(self, df: DataFrame) -> None:
        """Validate that ``df`` has every feature column, with types that match the training schema."""
        expected = self.feature_types
        require_columns(df, expected, f"the input of model {self.name}")
        actual = {
            name: "double" if dtype in _WIDEN_TO_DOUBLE else dtype
            for name, dtype in df.dtypes
        }
        if mismatches := [
            f"{name} is {actual[name]}, not {dtype}"
            for name, dtype in expected.items()
            if actual[name] != dtype
        ]:
            raise SchemaError(
                f"the input of model {self.name} must be conformed first: {'; '.join(mismatches)}"
            )

    def decide(self, df: DataFrame) -> DataFrame:
        """Score rows that have no missing features, adding ``DECISION_COLUMNS``. The probability is not rounded."""
        self.check_input(df)
        baseline_flag = (
            month_to_month()
            if "contract" in df.columns
            else F.lit(None).cast("boolean")
        )
        scored_df = self.classifier.predict(df).withColumn(
            PROBABILITY, pushdown_barrier(F.col(PROBABILITY))
        )
        return scored_df.withColumns(
            {
                "will_churn": F.col(PROBABILITY) >= self.threshold,
                "threshold": F.lit(self.threshold),
                "model_name": F.lit(self.name),
                "rule_baseline_would_flag": baseline_flag,
            }
        )

    def decide_where(self, df: DataFrame, condition: Column) -> DataFrame:
        """Replace the feature columns with ``DECISION_COLUMNS``, which are null unless ``condition`` holds.

        Non-matching rows are scored with placeholders for missing features, then their results are set to null.
        This takes a single pass, whereas a filter and union would compute the input twice.
        """
        fill_values = {
            name: 0 if dtype == "double" else ""
            for name, dtype in self.feature_types.items()
        }
        scored_df = self.decide(df.withColumn("_usable", condition).fillna(fill_values))
        masked_columns = (
            F.expr(f"CASE WHEN _usable THEN {name} END AS {name}")
            for name in DECISION_COLUMNS
        )
        return scored_df.select(
            *(name for name in df.columns if name not in fill_values), *masked_columns
        )

    def save(self, folder: ResultStore) -> None:
        """Save the bundle as the next version in ``folder``, superseding the previous one once complete.

        The model card is written last as a commit marker, so concurrent readers never load a partial model.
        """
        version_folder = folder.next_version()
        self.classifier.save(version_folder)
        types, spark = self.feature_types, folder.spark
        model_card = (
            self.name,
            self.threshold,
            self.settings.to_json(),
            list(types),
            types,
            spark.version,
        )
        version_folder.write_json(
            "card", literal_dataframe(spark, [model_card], **_MODEL_CARD_TYPES)
        )

    @classmethod
    def load(cls, folder: ResultStore) -> ModelBundle:
        """Load the latest complete version in ``folder``, along with its training settings."""
        version_folder = folder.newest_version("card")
        if version_folder is None:
            raise ModelNotFoundError(
                f"there is no saved model in {folder.path}; train one first"
            )
        model_card = version_folder.read_json(
            "card", schema_ddl(_MODEL_CARD_TYPES)
        ).first()
        settings = Settings.from_mapping(json.loads(model_card.settings))
        return cls(
            model_card.model_name,
            model_card.threshold,
            load_classifier(version_folder, settings.spec),
            settings,
        )
