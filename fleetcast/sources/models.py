"""The model store: boosted-tree models as a node table, one row per tree node,
partitioned by machine name.

A row goes to ``left_id`` when the feature value is at most ``threshold``; the
probability is ``1 / (1 + exp(-sum of reached leaf values))``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from fleetcast import schemas
from fleetcast.plans.runtime import path_exists

log = logging.getLogger(__name__)


def load_model_nodes(spark: SparkSession, path: str) -> DataFrame:
    """All stored node rows. A missing location gives no models and a warning."""
    if not path_exists(spark, path):
        log.warning("no model store at %s; no machine will be scored", path)
        return spark.createDataFrame([], schemas.MODEL_NODES)
    df = spark.read.schema(schemas.MODEL_NODES).parquet(path)
    return df.select(*schemas.MODEL_NODES.fieldNames())


def save_machine_models(nodes: DataFrame, path: str) -> None:
    """Write node rows partitioned by machine, replacing only the machines present in
    ``nodes``; other machines keep their stored rows."""
    (nodes.select(*schemas.MODEL_NODES.fieldNames())
          .repartition("machine")
          .write.mode("overwrite")
          .option("partitionOverwriteMode", "dynamic")
          .partitionBy("machine")
          .parquet(path))
