"""Build MLlib models from fitted parameters by writing and loading MLlib's persistence format."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.ml import Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vulnlake.session import get_shared_dir
from vulnlake.sources.folders import Folder


def metadata(
    spark: SparkSession, model: type[Model], settings: Mapping[str, Any], **sizes: int
) -> str:
    """Return the metadata JSON for a saved MLlib model."""
    class_name = (
        f"{model.__module__.replace('pyspark', 'org.apache.spark')}.{model.__name__}"
    )
    header = {
        "class": class_name,
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": f"model_{uuid.uuid4().hex[:12]}",
    }
    return json.dumps(
        {**header, "paramMap": dict(settings), "defaultParamMap": {}, **sizes}
    )


def build_mllib_model(
    spark: SparkSession, model: type[Model], metadata_json: str, **tables: DataFrame
) -> Model:
    """Write the metadata and tables to the shared directory and load them as an MLlib model."""
    folder = Folder(spark, get_shared_dir(spark)) / "fitted" / uuid.uuid4().hex
    spark.range(1, numPartitions=1).select(lit(metadata_json)).write.text(
        (folder / "metadata").path
    )
    for name, df in tables.items():
        df.write.parquet((folder / name).path)
    return model.load(folder.path)
