"""Written intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cartwise.session import checkpoint_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that no later step computes it again.

    Any executor can read the files, so the loss of one costs no recomputation.
    The folder is the session's checkpoint folder, or its warehouse where no
    checkpoint folder is set.
    """
    spark = df.sparkSession
    base = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    path = f"{base.rstrip('/')}/cartwise-{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
