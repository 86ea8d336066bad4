"""Registry of named, versioned models with their metrics and input and output schemas."""

import uuid
from dataclasses import asdict, dataclass

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame

from spanwatch.models import classifier
from spanwatch.schemas import LABEL, MODEL_INPUTS
from spanwatch.storage.files import Journal
from spanwatch.storage.warehouse import Warehouse

OPENING_MODEL = "bridge_opening"


@dataclass(frozen=True)
class Metrics:
    """A model's evaluation metrics on its held-out test set."""

    feature_rows: int
    test_rows: int
    accuracy: float
    weighted_f1: float


@dataclass(frozen=True)
class ModelCard:
    """Metadata for a model version. Schemas are ordered mappings of column name to type.

    A version without a `folder` is untrained because its training set was empty.
    """

    version: int
    folder: str | None
    settings: classifier.ClassifierSettings
    split_seed: int
    metrics: Metrics
    input_schema: dict[str, str]
    output_schema: dict[str, str]


@dataclass(frozen=True)
class SavedModel:
    """A registered model, ready to score."""

    card: ModelCard
    model: GBTClassificationModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add `probability` and `prediction`. Raise `ValueError` on an input schema mismatch."""
        actual_types = dict(df.dtypes)
        invalid_cols = [
            name
            for name, dtype in self.card.input_schema.items()
            if actual_types.get(name) != dtype
        ]
        if invalid_cols:
            raise ValueError(
                f"Model inputs are missing or of another type: {', '.join(invalid_cols)}"
            )
        return classifier.score(self.model, df, list(self.card.input_schema))


class Registry:
    """Stores all versions of a named model. Registered versions are immutable."""

    def __init__(self, warehouse: Warehouse, name: str = OPENING_MODEL):
        self._path = warehouse.path("models", name)
        self._versions = Journal(warehouse.spark, f"{self._path}/versions")

    def latest_version(self) -> int:
        """Return the latest version number (also the version count), or 0 if there are none."""
        return self._versions.last_number()

    def register(
        self,
        model: GBTClassificationModel | None,
        settings: classifier.ClassifierSettings,
        split_seed: int,
        metrics: Metrics,
    ) -> SavedModel:
        """Save the model as the next version."""
        folder = model and uuid.uuid4().hex
        if model:
            model.save(f"{self._path}/{folder}")
        card = ModelCard(
            version=self.latest_version() + 1,
            folder=folder,
            settings=settings,
            split_seed=split_seed,
            metrics=metrics,
            input_schema={
                name: data_type.simpleString()
                for name, data_type in MODEL_INPUTS.items()
            },
            output_schema={LABEL: "int"},
        )
        self._versions.write(card.version, asdict(card))
        return SavedModel(card, model)

    def card(self, version: int | None = None) -> ModelCard:
        """Return the model card for a version, defaulting to the latest."""
        latest = self.latest_version()
        version = latest if version is None else version
        if not 1 <= version <= latest:
            raise LookupError(f"{self._path} has no version {version}")
        entry = self._versions.read(version)
        entry["settings"] = classifier.ClassifierSettings(**entry["settings"])
        entry["metrics"] = Metrics(**entry["metrics"])
        return ModelCard(**entry)

    def load(self, version: int | None = None) -> SavedModel:
        """Load a model version from storage, defaulting to the latest."""
        card = self.card(version)
        model = card.folder and GBTClassificationModel.load(
            f"{self._path}/{card.folder}"
        )
        return SavedModel(card, model)
