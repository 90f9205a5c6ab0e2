"""FTRL-proximal logistic regression on binary features (McMahan et al. 2013)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Ftrl:
    """FTRL optimizer and its hyperparameters.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(n))``, where n is the sum of squared
    gradients. A weight stays exactly 0 until ``abs(z)`` exceeds ``l1``. Shards are trained independently
    for ``epochs`` passes and their states are then averaged. This repeats for ``mixings`` rounds.
    """

    alpha: float = 1.0
    beta: float = 0.5
    l1: float = 0.5
    l2: float = 0.01
    epochs: int = 4
    mixings: int = 3
    examples_per_shard: int = 5000

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the model weights from the optimizer state."""
        excess = np.maximum(np.abs(z) - self.l1, 0)
        return np.copysign(excess, -z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, feature_indices: np.ndarray, label: int
    ) -> None:
        """Update the state in place from one example whose active features are ``feature_indices``."""
        old_n = n[feature_indices]
        weights = self.weights(z[feature_indices], old_n)
        gradient = (1 + math.tanh(weights.sum() / 2)) / 2 - label
        n[feature_indices] = new_n = old_n + gradient * gradient
        z[feature_indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )

    def fit(
        self, examples: DataFrame, num_examples: int, num_features: int
    ) -> np.ndarray:
        """Fit ``num_features`` weights on ``num_examples`` rows of ``lot`` (a hash), ``label`` and ``slots``."""
        shard_id = F.pmod(
            "lot", F.lit(max(math.ceil(num_examples / self.examples_per_shard), 1))
        )
        shards = examples.withColumn("shard", shard_id).groupBy("shard")
        state = np.zeros((2, num_features))
        for _ in range(self.mixings):
            shard_states = shards.applyInArrow(
                lambda table: self._learn_shard(state, table),
                "slot bigint, z double, n double",
            )
            # Average as decimals so that the result does not depend on shard order.
            means = (
                F.avg(F.col(name).cast("decimal(24, 10)")).cast("double")
                for name in "zn"
            )
            feature_indices, *averages = (
                col.to_numpy()
                for col in shard_states.groupBy("slot").agg(*means).toArrow()
            )
            state[:, feature_indices] = averages
        return self.weights(*state)

    def _learn_shard(self, state: np.ndarray, shard: pa.Table) -> pa.Table:
        z, n = state.copy()
        shard = shard.sort_by("lot")
        features = shard["slots"].to_numpy()
        labels = shard["label"].to_pylist()
        for _ in range(self.epochs):
            for feature_indices, label in zip(features, labels, strict=True):
                self.learn(z, n, feature_indices, label)
        updated_indices = np.flatnonzero(n != state[1])
        return pa.table(
            {"slot": updated_indices, "z": z[updated_indices], "n": n[updated_indices]}
        )
