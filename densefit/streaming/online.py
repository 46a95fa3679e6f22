"""Online models trained on a stream one week at a time, independent of micro-batch boundaries."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Iterator
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from densefit.frames import create_local_df
from densefit.functions.dates import week_start
from densefit.models import (
    CENTERS_SCHEMA,
    LinearModel,
    center_lists,
    collect_center_matrix,
)
from densefit.operators.assignment import Centers
from densefit.operators.codebook import apply_minibatch_update
from densefit.operators.features import valid_points, valid_samples
from densefit.operators.gradient_descent import (
    DescentState,
    run_gradient_descent,
    make_gradient_from_summary,
)
from densefit.operators.kmeans import compute_cluster_sums
from densefit.operators.summaries import summarize_by
from densefit.sources.journal import Journal, FitCheckpoint
from densefit.streaming.sinks import start


class WeeklyLearner(ABC):
    """Base class for models that train on each week of ``arrived_at`` exactly once, in order.

    Micro-batches are first staged in an inbox directory, partitioned by week, so rows and files may arrive out of
    order. Closing a week trains the model on it and publishes the new state. Late rows for a closed week are
    quarantined without failing the stream, and are available from :meth:`stragglers`.
    """

    COLUMNS: str

    def __init__(self, spark: SparkSession, path: str, initial: dict, **parameters):
        self.spark = spark
        self.path = path
        self._initial = initial
        self._published = FitCheckpoint(spark, f"{path}/models", **parameters)
        self._inbox = Journal(spark, f"{path}/inbox")

    @abstractmethod
    def _usable(self, stream: DataFrame) -> DataFrame:
        """Select the valid rows and the training columns, along with ``arrived_at``."""

    @abstractmethod
    def _learn(
        self, state: dict, paths_by_week: dict[str, list[str]]
    ) -> Iterator[dict]:
        """Train on each week's staged partitions and yield the model state after each week."""

    def start(
        self,
        stream: DataFrame,
        trigger_interval: str | None = None,
        open_weeks: int | None = None,
    ) -> StreamingQuery:
        """Start staging the stream. If ``open_weeks`` is set, each batch also closes all but that many latest weeks."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            latest_entry = self._inbox.latest()
            if latest_entry is None or latest_entry["batch_id"] != batch_id:
                self._store(batch_df, batch_id)
            if open_weeks:
                self._learn_from(dict(list(self._open_weeks().items())[:-open_weeks]))

        training_df = (
            self._usable(stream)
            .withColumn("week", week_start("arrived_at").cast("string"))
            .drop("arrived_at")
        )
        return start(
            training_df.writeStream.foreachBatch(process_batch),
            self.path,
            trigger_interval,
        )

    def close_weeks(self, before: date = date.max) -> None:
        """Train on staged weeks starting earlier than ``before`` (default: all). Call while the stream is stopped."""
        self._learn_from(
            {
                week: paths
                for week, paths in self._open_weeks().items()
                if week < before.isoformat()
            }
        )

    def stragglers(self) -> DataFrame:
        """Return the rows that arrived after their ``week`` was closed, with ``status`` set to ``week_closed``."""
        paths = [
            path
            for entry in self._inbox.newest_first()
            for path in entry.get("late", [])
        ]
        return self._read(paths).withColumn("status", lit("week_closed"))

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(f"week string, {self.COLUMNS}").parquet(*paths)

    def _state(self) -> dict:
        return self._published.latest() or self._initial | {"week": ""}

    def _open_weeks(self) -> dict[str, list[str]]:
        latest_entry = self._inbox.latest() or {"weeks": {}}
        last_closed_week = self._state()["week"]
        return {
            week: paths
            for week, paths in sorted(latest_entry["weeks"].items())
            if week > last_closed_week
        }

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_path = f"{self.path}/inbox/{uuid.uuid4().hex}"
        batch_df.withColumn("week_start", col("week")).write.partitionBy(
            "week_start"
        ).parquet(batch_path)
        paths_by_week = self._open_weeks()
        last_closed_week = self._state()["week"]
        late_paths = []
        for (week,) in self._read([batch_path]).select("week").distinct().collect():
            (
                late_paths
                if week <= last_closed_week
                else paths_by_week.setdefault(week, [])
            ).append(f"{batch_path}/week_start={week}")
        self._inbox.append(
            {"batch_id": batch_id, "weeks": paths_by_week, "late": late_paths}
        )

    def _learn_from(self, paths_by_week: dict[str, list[str]]) -> None:
        for week, state in zip(
            paths_by_week, self._learn(self._state(), paths_by_week)
        ):
            self._published.save(state | {"week": week})


class OnlineKMeans(WeeklyLearner):
    """Online k-means with exponential decay, for streams whose distribution drifts over time.

    Each week, every center's mass is multiplied by ``decay``. The center is then updated to the weighted mean of
    its previous position (weighted by that mass) and its new points. Centers with no new points are unchanged.
    """

    COLUMNS = "features array<double>"

    def __init__(
        self, spark: SparkSession, path: str, centers: Centers, decay: float = 0.5
    ):
        centers = collect_center_matrix(centers)
        self.dim, self.decay = centers.shape[1], decay
        initial_state = {"centers": centers.tolist(), "masses": [0.0] * len(centers)}
        super().__init__(
            spark, path, initial_state, start=center_lists(centers), decay=decay
        )

    def centers(self) -> DataFrame:
        """Return the latest published ``center`` and ``mass`` of each cluster."""
        state = self._state()
        rows = zip(
            range(len(state["masses"])),
            center_lists(np.array(state["centers"])),
            state["masses"],
        )
        return create_local_df(self.spark, rows, f"{CENTERS_SCHEMA}, mass double")

    def _usable(self, stream: DataFrame) -> DataFrame:
        return valid_points(stream, self.dim).select("arrived_at", "features")

    def _learn(
        self, state: dict, paths_by_week: dict[str, list[str]]
    ) -> Iterator[dict]:
        centers = np.array(state["centers"])
        masses = np.array(state["masses"])
        for paths in paths_by_week.values():
            sums = compute_cluster_sums(self._read(paths), centers)
            means = sums[:, :-1] / np.maximum(sums[:, -1:], 1)
            counts = sums[:, -1]
            centers, masses = apply_minibatch_update(
                centers, self.decay * masses, means, counts
            )
            yield {"centers": centers.tolist(), "masses": masses.tolist()}


class OnlineGradientDescent(WeeklyLearner):
    """Online linear regression without an intercept, evaluated on each week's samples before training on them.

    Each week runs ``iterations`` gradient steps, warm-started from the current weights, with the step size reset.
    """

    COLUMNS = "label double, features array<double>"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        dim: int,
        step: float = 0.1,
        iterations: int = 10,
    ):
        self.dim = dim
        self.step = step
        self.iterations = iterations
        super().__init__(
            spark,
            path,
            {"weights": [0.0] * dim},
            dim=dim,
            step=step,
            iterations=iterations,
        )

    def model(self) -> LinearModel:
        return LinearModel.of(self._state()["weights"])

    def history(self) -> DataFrame:
        """Return each week's sample count ``n`` and its mean squared error before and after training."""
        states = self._published.newest_first()
        rows = sorted(
            (date.fromisoformat(s["week"]), s["n"], s["mse_before"], s["mse_after"])
            for s in states
        )
        return create_local_df(
            self.spark,
            rows,
            "week_start date, n long, mse_before double, mse_after double",
        )

    def _usable(self, stream: DataFrame) -> DataFrame:
        return valid_samples(stream, self.dim).select("arrived_at", "label", "features")

    def _learn(
        self, state: dict, paths_by_week: dict[str, list[str]]
    ) -> Iterator[dict]:
        samples = self._read(
            [path for paths in paths_by_week.values() for path in paths]
        )
        summaries = summarize_by(samples, self.dim, "week")
        model = LinearModel.of(state["weights"])
        for summary in map(summaries.get, paths_by_week):
            mse_before = summary.mse(model)
            model = run_gradient_descent(
                make_gradient_from_summary(summary),
                DescentState(model.weights),
                self.iterations,
                self.step,
                0.0,
            ).model
            yield {
                "weights": model.weights,
                "n": summary.n,
                "mse_before": mse_before,
                "mse_after": summary.mse(model),
            }
