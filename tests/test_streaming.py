"""Streaming tests with incremental input, query restarts and micro-batch replay."""

from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from densefit import ProgressMismatchError
from densefit.plans import inputs
from densefit.plans.regression import streams
from densefit.plans.statements import load_sql_statements
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.quarantine import ValidatedTable
from densefit.sources.tables import read_table, stream_table
from densefit.streaming.ingest import validate_labeled_lines
from densefit.streaming.monitors import (
    daily_cluster_drift,
    daily_model_error,
    running_series_regression,
)
from densefit.streaming.online import OnlineGradientDescent, OnlineKMeans
from densefit.streaming.sinks import append_with_quarantine, upsert_updates
from tests import brute_force as brute
from tests.support import assert_matches_sql, assert_rows

STATEMENTS = load_sql_statements()


class IncrementalStreamFeeder:
    """Feeds a table to a streaming query in three batches, restarting the query for each."""

    def __init__(self, spark, data, folder: Path):
        self.spark = spark
        self.data = data
        self.folder = folder
        self.output = str(folder / "output")

    def run(self, table_name: str, start_query, order_by: str | None = None) -> None:
        table = pq.read_table(f"{self.data.path}/{table_name}.parquet")
        shuffled = table.take(np.random.default_rng(0).permutation(len(table)))
        table = shuffled.sort_by(order_by) if order_by else shuffled
        for batch_id, row_indices in enumerate(
            np.array_split(np.arange(len(table)), 3)
        ):
            self.deliver(table_name, table.take(row_indices), start_query)
            if batch_id == 1:
                self._forget_commit(batch_id)

    def deliver(self, table_name: str, batch: pa.Table, start_query) -> None:
        folder = self.folder / f"{table_name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(batch, folder / f"{len(list(folder.iterdir()))}.parquet")
        start_query(
            stream_table(self.spark, str(self.folder), table_name)
        ).awaitTermination()

    def _forget_commit(self, batch_id: int) -> None:
        """Delete a batch's commit markers to simulate a crash between writing its output and committing it."""
        for marker in (str(batch_id), f".{batch_id}.crc"):
            Path(self.output, "_checkpoint", "commits", marker).unlink()


@pytest.fixture
def feed(spark, data, tmp_path) -> IncrementalStreamFeeder:
    return IncrementalStreamFeeder(spark, data, tmp_path)


def test_each_line_is_parsed_or_quarantined_with_raw_text_exactly_once(
    spark, data, feed
):
    feed.run(
        "labeled_lines",
        lambda stream: append_with_quarantine(
            validate_labeled_lines(stream, 8), feed.output
        ),
    )
    table = ValidatedTable.read(spark, feed.output)
    from_clause = f"({STATEMENTS['stream_ingest_labeled_lines']}) JOIN labeled_lines USING (line_id)"
    for df, status, column in (
        (table.clean, "ok", "label"),
        (table.quarantined, "bad", "line"),
    ):
        expected = data.rows(
            f"SELECT line_id, {column} FROM {from_clause} WHERE status = '{status}'"
        )
        assert_rows(df.select("line_id", column), expected)


def test_running_regression_handles_dirty_rows_and_large_x_in_later_batch(spark, feed):
    table = KeyedTable(spark, feed.output, ["series_id"])
    schema = pa.schema(
        {
            "pair_id": pa.int64(),
            "series_id": pa.int64(),
            "x": pa.float64(),
            "y": pa.float64(),
        }
    )

    def start_query(stream):
        return upsert_updates(
            running_series_regression(stream, ["series_id"], "pair_id"), table
        )

    invalid_batch = [(0, 1, None, 1.0), (9, 3, 1.0, np.inf)]
    small_x_batch = [
        (0, 1, 1.0, 3.0),
        (1, 1, 2.0, 5.0),
        (1, 1, 2.0, 5.0),
        (2, None, 0.0, 7.0),
        (None, None, 1.0, 7.0),
    ]
    large_x_batch = [(3, 1, 70_000.0, 140_001.0), (0, 2, 5.0, 5.0), (None, 1, 9.0, 9.0)]
    for rows in (invalid_batch, small_x_batch, large_x_batch):
        feed.deliver("xy_pairs", pa.table(list(zip(*rows)), schema=schema), start_query)
    assert_rows(table.read(), [(1, 3, 2, 1, 1), (None, 2, 0, 7, None)])


def test_late_points_update_daily_cluster_drift(spark, data, feed):
    table = KeyedTable(spark, feed.output, ["measured_on", "cluster_no"])
    feed.run(
        "points",
        lambda stream: upsert_updates(
            daily_cluster_drift(stream, data.centers("live")), table
        ),
    )
    assert_matches_sql(table.read(), data, STATEMENTS["stream_cluster_drift"])


def test_late_samples_update_daily_model_error(spark, data, feed):
    table = KeyedTable(spark, feed.output, ["dataset_id", "measured_on"])
    model = inputs.load_current_model(spark, data.path)
    feed.run(
        "labeled_points",
        lambda stream: upsert_updates(
            daily_model_error(stream, model, ["dataset_id"]), table
        ),
    )
    assert_matches_sql(table.read(), data, STATEMENTS["stream_model_error"])


def test_online_kmeans_applies_each_week_once_with_out_of_order_files(
    spark, data, feed
):
    live_centers = data.centers("live")
    feed.run(
        "points",
        lambda stream: OnlineKMeans(spark, feed.output, live_centers).start(stream),
    )
    learner = OnlineKMeans(spark, feed.output, live_centers)
    learner.close_weeks(before=date(2025, 2, 1))
    learner.close_weeks()
    learner.close_weeks()
    rows, points = data.points()
    assert_rows(
        learner.centers(),
        zip(
            range(12),
            *brute.online_kmeans(
                points, brute.get_week_starts(rows.arrived_at), live_centers
            ),
        ),
    )
    with pytest.raises(ProgressMismatchError, match="decay"):
        OnlineKMeans(spark, feed.output, live_centers, decay=0.9).centers()


def test_online_gradient_descent_applies_each_week_once_and_continues_after_late_data(
    spark, data, feed
):
    def start_query(stream):
        return OnlineGradientDescent(spark, feed.output, 10).start(stream, open_weeks=1)

    feed.run("labeled_points", start_query, "arrived_at")
    rows, x, y = data.samples()
    expected = brute.online_gradient_descent(
        x, y, brute.get_week_starts(rows.arrived_at)
    )
    learner = OnlineGradientDescent(spark, feed.output, 10)
    assert_rows(learner.history(), expected[:-1])
    learner.close_weeks()
    learner.close_weeks()
    assert_rows(learner.history(), expected)

    assert learner.stragglers().count() == 0
    for day in (datetime(2025, 1, 8), datetime(2025, 6, 4), datetime(2025, 7, 2)):
        feed.deliver(
            "labeled_points",
            pa.table({"label": [2.0], "features": [[0.0] * 10], "arrived_at": [day]}),
            start_query,
        )
    assert_rows(
        learner.stragglers().drop("features"), [("2025-01-06", 2, "week_closed")]
    )
    assert_rows(learner.history(), [*expected, (date(2025, 6, 2), 1, 4, 4)])


def test_weekly_query_reads_unordered_files_in_bounded_batches(
    spark, data, tmp_path, monkeypatch
):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 2)
    read_table(spark, data.path, "labeled_points").repartition(5).write.parquet(
        f"{tmp_path}/labeled_points.parquet"
    )
    rows, x, y = data.samples()
    history = streams.stream_online_gradient_descent(
        spark, str(tmp_path), f"{tmp_path}/output"
    )
    assert_rows(
        history,
        brute.online_gradient_descent(x, y, brute.get_week_starts(rows.arrived_at)),
    )
    assert len(list(tmp_path.glob("output/inbox/*.json"))) == 3
