"""Labelled documents, all or a bounded sample, and the optimiser for the models fitted on them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _known(labels: DataFrame, label_col: str, learn_from: Column, id_col: str) -> DataFrame:
    return labels.where(learn_from & F.col(id_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("label"))


def labelled(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``label`` (0 or 1) for every document that has one.

    ``learn_from`` is a condition on the columns of ``labels``. Rows are dealt by their id
    whatever the size of ``labels``, so each task gets a fair mix however the files are cut."""
    known = _known(labels, label_col, learn_from, id_col).where("label in (0, 1)")
    return docs.drop("label").join(known.hint("shuffle_hash"), id_col)


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, learn_from: Column, per_class: int, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with ``label`` (0 or 1) for at most ``per_class`` documents of each label.

    ``learn_from`` is a condition on the columns of ``labels``. The choice follows a hash of
    the id, so it is even over the table and the same in every run.
    """
    known = _known(labels, label_col, learn_from, id_col)
    parts = [known.where(F.col("label") == k).orderBy(F.xxhash64(id_col), id_col).limit(per_class) for k in (0, 1)]
    return docs.drop("label").join(F.broadcast(parts[0].unionByName(parts[1])), id_col)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class Adagrad:
    """Gradient steps scaled by each parameter's own past gradients."""

    def __init__(self, rate: float):
        self.rate, self.seen = rate, {}

    def step(self, name: str, values: np.ndarray, gradient: np.ndarray, rows: np.ndarray | None = None) -> None:
        """Moves ``values``, or its ``rows`` (which may repeat), against ``gradient``."""
        past = self.seen.setdefault(name, np.full_like(values, 1e-6))
        if rows is None:
            past += gradient**2
            values -= self.rate * gradient / np.sqrt(past)
            return
        order = np.argsort(rows, kind="stable")
        at, starts = np.unique(rows[order], return_index=True)
        total = np.add.reduceat(gradient[order], starts)
        past[at] += total**2
        values[at] -= self.rate * total / np.sqrt(past[at])
