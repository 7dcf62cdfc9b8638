"""Embedding vectors as exact whole numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/embeddings.parquet")


def all_finite(vector: Column) -> Column:
    """Whether a vector of doubles holds neither NULL nor a non-finite number."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, x): every vector free of NULL and non-finite components, each
    component c as floor(scale * c)."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("v")).where(all_finite(F.col("v")))
    return rows.select("vec_id", F.transform("v", lambda c: F.floor(c * scale)).alias("x"))


def matrix(lists: pa.Array) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
