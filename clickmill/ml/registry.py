"""File-based registry of purchase model versions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from clickmill.ml.classifier import PurchaseModel
from clickmill.sources import files


class ModelRegistry:
    """Versioned model store. The highest version is current, and versions are only visible once fully written."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._last_loaded: dict[int, PurchaseModel] = {}

    def path(self, version: int) -> str:
        """Return the directory of a model version."""
        return f"{self.root}/versions/version={version}"

    def current_version(self) -> int | None:
        """Return the latest version, or None if no model has been published."""
        return max(
            map(
                int,
                files.list_partition_values(
                    self.spark, f"{self.root}/versions", "version"
                ),
            ),
            default=None,
        )

    def publish(self, model: PurchaseModel) -> int:
        """Save a model with its mappings as the new current version, and return the version number."""
        version = (self.current_version() or 0) + 1
        if not files.write_once(self.spark, self.path(version), model.save):
            raise FileExistsError(f"Another run published version {version}")
        return version

    def load(self, version: int) -> PurchaseModel:
        """Load a model version. Versions are immutable, so the most recently loaded one is cached."""
        if version not in self._last_loaded:
            self._last_loaded = {
                version: PurchaseModel.load(self.spark, self.path(version))
            }
        return self._last_loaded[version]

    def score(self, features_df: DataFrame, id_column: str) -> DataFrame:
        """Add ``probability`` and ``model_version`` using the current model. Both are null if none is published."""
        version = self.current_version()
        if version is None:
            scored_df = features_df.withColumn("probability", lit(None).cast("double"))
        else:
            scored_df = self.load(version).score(features_df, id_column)
        return scored_df.withColumn("model_version", lit(version).cast("int"))
