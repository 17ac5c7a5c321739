"""Save and load trained model parameters, so later runs can apply a model without retraining.

Parameters are plain arrays of bounded size, and are never pickled.
"""

from __future__ import annotations

import io
import uuid
from typing import Any

import numpy as np
import numpy.typing as npt
from pyspark.sql import SparkSession

from porchlight.errors import MissingInputError
from porchlight.sources.files import Location


def save_parameters(
    spark: SparkSession, folder: str, model: str, **parameters: npt.ArrayLike
) -> None:
    """Write the parameters to a temporary file and rename it once complete. Never overwrites an existing model."""
    target = _file(spark, folder, model)
    buffer = io.BytesIO()
    if target.exists():
        raise FileExistsError(target.path)
    np.savez_compressed(buffer, **parameters)
    temp_file = _file(spark, folder, f"_unfinished-{uuid.uuid4().hex}")
    temp_file.write_bytes(buffer.getvalue())
    temp_file.move_to(target)


def load_parameters(spark: SparkSession, folder: str, model: str) -> dict[str, Any]:
    """Load the saved arrays, keyed by name. Scalars are returned as Python numbers."""
    source = _file(spark, folder, model)
    if not source.exists():
        raise MissingInputError(f"no saved model at {source.path}")
    with np.load(io.BytesIO(source.read_bytes()), allow_pickle=False) as archive:
        return {
            name: values if values.ndim else values.item()
            for name, values in archive.items()
        }


def _file(spark: SparkSession, folder: str, name: str) -> Location:
    return Location(spark, folder) / f"{name}.npz"
