"""Where jobs write when the caller names no output folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from fleetwatch.session import checkpoint_root


def default_output(spark: SparkSession, name: str) -> str:
    """A fresh folder for ``name`` under the cluster's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/fleetwatch/{name}-{uuid.uuid4().hex[:12]}"
