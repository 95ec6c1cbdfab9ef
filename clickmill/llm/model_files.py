"""Save and load trained models as folders on shared storage, with arrays in NumPy format and metadata in JSON.

The metadata is written last as a commit marker, so any model that loads is complete. Nothing is pickled.
"""

import io
import json
from collections.abc import Mapping

import numpy as np
from pyspark.sql import SparkSession

from clickmill.sources import files


def save(
    spark: SparkSession,
    folder: str,
    description: Mapping[str, object],
    **arrays: np.ndarray,
) -> None:
    """Write a model's arrays and metadata. Fails if the folder already contains a model."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    files.write_bytes(spark, f"{folder}/arrays.npz", buffer.getvalue())
    files.publish_text(spark, f"{folder}/model.json", json.dumps(description))


def load(spark: SparkSession, folder: str) -> dict:
    """Load a model's metadata entries and arrays into a single dict keyed by name."""
    description = json.loads(files.read_text(spark, f"{folder}/model.json"))
    return description | dict(
        np.load(io.BytesIO(files.read_bytes(spark, f"{folder}/arrays.npz")))
    )
