"""Exact Shapley values of boosted trees, from weighted decision paths.

Knowing some inputs of a row, a tree's expected value is the sum over its
leaves of the leaf's value times a product over the inputs on its path: 1 or 0
for a known input (the row meets the path's conditions on it or not), and for
an unknown one the share of training rows that go the path's way. A leaf
therefore credits an input by a sum over subsets of the few inputs on its own
path, which depends on the row only through which of them it meets. These
credits are worked out once per leaf for all such patterns; a row then looks
them up. Their sum over all leaves is the Shapley value.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barkit.ml.boosting import key_schema, margins, matrix, trees_of


class Leaf(NamedTuple):
    """The inputs on a leaf's path, the range [low, high) that the path leaves
    of each, and the credit of each input for every pattern of inputs met."""

    inputs: np.ndarray
    low: np.ndarray
    high: np.ndarray
    credits: np.ndarray


def credits(value: float, shares: np.ndarray) -> np.ndarray:
    """Patterns x inputs: bit j of the pattern says that input j is met."""
    m = len(shares)
    met = (np.arange(2**m)[:, None] >> np.arange(m)) & 1
    found = np.zeros((2**m, m))
    for j in range(m):
        # by size: the summed products over all subsets of the other inputs
        subsets = np.zeros((2**m, m))
        subsets[:, 0] = 1
        for i in range(m):
            if i != j:
                subsets = subsets * shares[i] + np.column_stack([np.zeros(2**m), subsets[:, :-1]]) * met[:, i : i + 1]
        weights = [math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m) for s in range(m)]
        found[:, j] = value * (met[:, j] - shares[j]) * (subsets @ weights)
    return found


def leaves(model: np.ndarray) -> tuple[float, list[Leaf]]:
    """The model's expected margin and its leaves."""
    bias, found = 0.0, []
    for tree in trees_of(model):
        open_paths = [(0, {})]
        while open_paths:
            at, path = open_paths.pop()
            node = tree[at]
            if node["left"] >= 0:
                f, left = int(node["feature"]), int(node["left"])
                low, high, share = path.get(f, (-np.inf, np.inf, 1.0))
                for child, ends in ((left, (low, min(high, node["threshold"]))), (left + 1, (max(low, node["threshold"]), high))):
                    open_paths.append((child, {**path, f: (*ends, share * tree[child]["cover"] / node["cover"])}))
                continue
            low, high, share = np.array(list(path.values())).reshape(-1, 3).T
            bias += node["value"] * share.prod()
            if path:
                found.append(Leaf(np.array(list(path)), low, high, credits(node["value"], share)))
    return float(bias), found


def shapley_values(x: np.ndarray, found: list[Leaf]) -> np.ndarray:
    """Rows x inputs. A missing value counts as below all others."""
    # one input's values lie side by side, as a leaf reads only a few inputs
    columns = np.ascontiguousarray(np.where(np.isnan(x), -np.inf, x).T)
    total = np.zeros(columns.shape)
    for leaf in found:
        pattern = np.zeros(len(x), np.int64)
        for place, (i, low, high) in enumerate(zip(leaf.inputs, leaf.low, leaf.high)):
            pattern |= ((columns[i] >= low) & (columns[i] < high)).astype(np.int64) << place
        for i, credit in zip(leaf.inputs, leaf.credits.T.copy()):
            total[i] += credit[pattern]
    return np.ascontiguousarray(total.T)


def contributions(rows: DataFrame, inputs: Sequence[str], model: np.ndarray) -> DataFrame:
    """The rows with their ``margin``, the model's ``bias`` and a map of each
    input's contribution; bias and contributions add up to the margin."""
    bias, found = leaves(model)
    shared = rows.sparkSession.sparkContext.broadcast((model, found))
    names = list(inputs)

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, found = shared.value
        for batch in batches:
            x = matrix(batch)
            parts = [pa.array(margins(x, model)), pa.array(np.full(len(x), bias)), pa.array(list(shapley_values(x, found)), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *parts], [*batch.schema.names[:-1], "margin", "bias", "parts"])

    kept = [c for c in rows.columns if c not in names]
    x = F.array(*(F.col(c).cast("double") for c in names)).alias("x")
    explained = rows.select(*kept, x).mapInArrow(explain, f"{key_schema(rows, kept)}, margin double, bias double, parts array<double>")
    return explained.select(*kept, "margin", "bias", F.map_from_arrays(F.array(*map(F.lit, names)), "parts").alias("contributions"))
