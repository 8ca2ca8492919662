"""Helpers shared by the corpus tests."""

from __future__ import annotations

import random
import re
import subprocess
import sys
from collections.abc import Callable, Iterable
from zlib import crc32

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def prose(seed: int, words: int = 60) -> str:
    """Generate deterministic, non-toxic text from a small vocabulary."""
    return " ".join(
        random.Random(seed).choices(
            "the river runs past an old mill and under a bridge".split(), k=words
        )
    )


def reference_tokenize(text: str | None) -> list[bytes]:
    """Split text into tokens of ASCII alphanumerics and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def assert_holdout_split(rows: Iterable[Row], docs: DataFrame) -> None:
    """Assert that each document has exactly one row, with the correct `held_out` flag for its fold."""
    expected = [
        (doc_id, crc32(str(doc_id).encode()) % 5 == 0)
        for (doc_id,) in docs.select("doc_id").collect()
    ]
    assert sorted((row.doc_id, row.held_out) for row in rows) == sorted(expected)


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns({name: F.lit("extra") for name in column_names.split()})


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the minimum node ID in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}


def assert_gradient(
    loss_fn: Callable[[], float], params: np.ndarray, gradient: np.ndarray
) -> None:
    """Check `gradient` against a central finite difference of `loss_fn`, perturbing `params` in a random direction."""
    step = np.random.default_rng(0).normal(0, 1e-7, params.shape)
    params += step
    loss_plus = loss_fn()
    params -= 2 * step
    loss_minus = loss_fn()
    params += step
    assert (gradient * step).sum() == pytest.approx(
        (loss_plus - loss_minus) / 2, rel=1e-3, abs=1e-14
    )


def assert_task_is_self_contained(task: Callable[[], object]) -> None:
    """Assert that the pickled task runs in a process that, like an executor, cannot import this library."""
    script = "import pickle, sys; sys.modules['blotter'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", script], input=cloudpickle.dumps(task), check=True
    )
