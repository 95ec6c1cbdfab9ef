"""Purchase classifier using Spark ML gradient-boosted trees with logistic loss."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    least,
    lit,
    posexplode,
    when,
)

from clickmill.ml import encoding
from clickmill.ml.calibration import Calibration
from clickmill.ml.encoding import FEATURES, LABEL_COLUMN
from clickmill.ml.metrics import compute_training_metrics
from clickmill.runtime import run_concurrently, materialize
from clickmill.sources import files

HISTOGRAM_BINS = 256
# Under logistic loss a row's Hessian is at most 1/4, so each unit of child weight requires this many rows.
ROWS_PER_CHILD_WEIGHT = 4
# Number of training partitions. Spark ML samples rows per partition, so like the seed it affects the model.
PARTITIONS_CONF_KEY = "spark.clickmill.training.partitions"
DEFAULT_PARTITIONS = 8
# Spark ML rejects infinite inputs. Trees only compare values, so capping them does not change any split.
_MAX_FEATURE_VALUE = 1e300
# Above this node count, a model's column expression is too large for efficient code generation.
_MAX_EXPRESSION_NODES = 64


class InsufficientClassesError(ValueError):
    """Raised when the training data does not contain both purchases and non-purchases."""


@dataclass(frozen=True)
class BoostingParams:
    """Classifier hyperparameters.

    Spark gives the first tree full weight, so ``learning_rate`` only applies from the second round.
    ``colsample`` is applied per node, and ``gamma`` is the minimum total gain required for a split.
    """

    rounds: int = 1
    max_depth: int = 1
    learning_rate: float = 0.3
    min_child_weight: int = 1
    subsample: float = 0.8
    colsample: float = 0.8
    gamma: float = 0.0
    seed: int = 0


@dataclass(frozen=True)
class TrainingSet:
    """Encoded feature rows and their category mappings, materialized once for reuse across fits."""

    rows: DataFrame
    mappings: DataFrame
    row_count: int

    @classmethod
    def of(cls, rows: DataFrame, id_column: str = "feature_seq") -> "TrainingSet":
        """Encode feature rows. Raises ``InsufficientClassesError`` unless both classes are present."""
        (row_count, purchase_count), mappings = run_concurrently(
            rows.sparkSession,
            rows.agg(count("*"), count_if(col(LABEL_COLUMN) == 1)).first,
            lambda: materialize(encoding.build_category_mappings(rows)),
        )
        if not 0 < purchase_count < row_count:
            raise InsufficientClassesError(
                f"Training needs both labels, but {purchase_count} of {row_count} rows are purchases"
            )
        encoded_df = encoding.encode(rows, mappings, id_column).select(
            col(id_column).alias("_id"), *FEATURES, LABEL_COLUMN
        )
        return cls(materialize(encoded_df), mappings, row_count)

    def in_fixed_order(self) -> DataFrame:
        """Repartition and sort the rows deterministically.

        Seeded sampling is only reproducible if partitioning and order are independent of core count and file layout.
        """
        num_partitions = int(
            self.rows.sparkSession.conf.get(
                PARTITIONS_CONF_KEY, str(DEFAULT_PARTITIONS)
            )
        )
        return self.rows.repartition(num_partitions, "_id").sortWithinPartitions(
            self.rows.columns
        )

    @contextmanager
    def examples(self) -> Iterator[DataFrame]:
        """Yield feature vectors and labels in deterministic order, cached until the outermost context exits.

        Spark ML scans its input several times per fit and would otherwise repeat the sort on every pass.
        """
        examples = _with_feature_vector(self.in_fixed_order()).select(
            "_features", LABEL_COLUMN
        )
        if examples.storageLevel.useDisk:
            yield examples
            return
        try:
            yield examples.persist()
        finally:
            examples.unpersist()


def _feature_columns() -> list[Column]:
    return [
        least(col(name).cast("double"), lit(_MAX_FEATURE_VALUE)) for name in FEATURES
    ]


def _with_feature_vector(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.withColumn(
        "_features", array_to_vector(array(*_feature_columns()))
    )


def _vote(node: JavaObject, feature_columns: list[Column]) -> Column:
    """Build a column expression for the prediction of the subtree rooted at ``node``."""
    if not node.numDescendants():
        return lit(node.prediction())
    split = node.split()
    goes_left = feature_columns[split.featureIndex()] <= split.threshold()
    return when(goes_left, _vote(node.leftChild(), feature_columns)).otherwise(
        _vote(node.rightChild(), feature_columns)
    )


def _with_margin(gbt_model: GBTClassificationModel, encoded_df: DataFrame) -> DataFrame:
    """Add the model's raw score as ``_margin``.

    Small models are inlined as a column expression, since building per-row vectors costs far more than a few trees.
    """
    if gbt_model.totalNumNodes <= _MAX_EXPRESSION_NODES:
        feature_columns = _feature_columns()
        tree_preds = (
            _vote(tree._java_obj.rootNode(), feature_columns)
            for tree in gbt_model.trees
        )
        return encoded_df.withColumn(
            "_margin",
            sum(
                pred * weight for pred, weight in zip(tree_preds, gbt_model.treeWeights)
            ),
        )
    scored_df = gbt_model.transform(_with_feature_vector(encoded_df))
    return scored_df.select(
        *encoded_df.columns, vector_to_array("_margins")[1].alias("_margin")
    )


@dataclass(frozen=True)
class PurchaseModel:
    """A fitted GBT model with its category mappings and probability calibration."""

    trees: GBTClassificationModel
    mappings: DataFrame
    calibration: Calibration

    @classmethod
    def fit(
        cls, training_set: TrainingSet, params: BoostingParams = BoostingParams()
    ) -> "PurchaseModel":
        """Fit on the full training set, treating category codes as numeric features."""
        estimator = GBTClassifier(
            featuresCol="_features",
            labelCol=LABEL_COLUMN,
            predictionCol="",
            maxIter=params.rounds,
            maxDepth=params.max_depth,
            stepSize=params.learning_rate,
            minInstancesPerNode=params.min_child_weight * ROWS_PER_CHILD_WEIGHT,
            subsamplingRate=params.subsample,
            featureSubsetStrategy=f"{params.colsample:.6f}",
            minInfoGain=params.gamma / training_set.row_count,
            maxBins=HISTOGRAM_BINS,
            seed=params.seed,
        )
        estimator.setRawPredictionCol("_margins").setProbabilityCol("")
        with training_set.examples() as examples:
            gbt_model = estimator.fit(examples)
        return cls(
            gbt_model,
            training_set.mappings,
            Calibration.fit(_with_margin(gbt_model, training_set.rows), col("_margin")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PurchaseModel":
        """Load a model written by ``save``. Models saved without a calibration keep their original scores."""
        gbt_model = (
            GBTClassificationModel.load(f"{path}/trees")
            .setRawPredictionCol("_margins")
            .setProbabilityCol("")
        )
        calibration_path = f"{path}/calibration.json"
        calibration = (
            json.loads(files.read_text(spark, calibration_path))
            if files.exists(spark, calibration_path)
            else {}
        )
        return cls(
            gbt_model,
            spark.read.schema(encoding.CATEGORY_MAPPING_SCHEMA).parquet(
                f"{path}/mappings"
            ),
            Calibration(**calibration),
        )

    def save(self, path: str) -> None:
        """Save the trees, mappings and calibration to a new directory."""
        spark = self.mappings.sparkSession
        run_concurrently(
            spark,
            lambda: self.trees.save(f"{path}/trees"),
            lambda: self.mappings.write.parquet(f"{path}/mappings"),
            lambda: files.write_text(
                spark,
                f"{path}/calibration.json",
                json.dumps(self.calibration._asdict()),
            ),
        )

    def score(self, rows: DataFrame, id_column: str) -> DataFrame:
        """Encode feature rows and add their purchase ``probability``."""
        return self.score_encoded(encoding.encode(rows, self.mappings, id_column))

    def score_encoded(
        self, encoded_df: DataFrame, name: str = "probability"
    ) -> DataFrame:
        """Add the purchase probability to rows that are already encoded."""
        probability = self.calibration.probability(col("_margin"))
        return _with_margin(self.trees, encoded_df).select(
            *encoded_df.columns, probability.alias(name)
        )

    def learning_curve(self, encoded_df: DataFrame) -> DataFrame:
        """Compute metrics for the staged predictions after each ``boost_round``, in a single pass."""
        df = _with_feature_vector(encoded_df)
        weighted_preds = []
        for index, (tree, weight) in enumerate(
            zip(self.trees.trees, self.trees.treeWeights)
        ):
            df = (
                tree.setFeaturesCol("_features")
                .setPredictionCol(f"_vote{index}")
                .transform(df)
            )
            weighted_preds.append(col(f"_vote{index}") * weight)
        staged_df = df.select(
            LABEL_COLUMN,
            posexplode(array(*accumulate(weighted_preds))).alias("index", "margin"),
        )
        probability = self.calibration.probability(col("margin"))
        scored_df = staged_df.withColumns(
            {"boost_round": col("index") + 1, "probability": probability}
        )
        return compute_training_metrics(scored_df, ["boost_round"])
