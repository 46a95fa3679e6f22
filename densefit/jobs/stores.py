"""Idempotent jobs that incrementally update stored fits as new data is loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, zeroifnull

from densefit.functions.moments import merge_moments
from densefit.operators.features import valid_samples
from densefit.operators.least_squares import fit_ols_by_group
from densefit.operators.series import filter_valid_pairs
from densefit.operators.simple_ols import summarize_pairs
from densefit.sources.keyed_table import KeyedTable
from densefit.sources.quarantine import get_valid_rows
from densefit.sources.workspace import materialize

MAX_BROADCAST_KEYS = 1_000_000


def merge_series_moments(store: KeyedTable, pairs: DataFrame, load_id: str) -> None:
    """Merge a batch of pairs into each series' stored ``moments`` without rereading earlier loads.

    Updated rows record the load ID in ``last_load`` and the number of new pairs in ``n_added``. The load is
    skipped if its ID has already been applied to the store.
    """
    if store.has_load(load_id):
        return
    updates = summarize_pairs(filter_valid_pairs(pairs), by=store.keys).withColumns(
        {"last_load": lit(load_id), "n_added": col("moments.n")}
    )
    if store.exists():
        existing = store.read().select(*store.keys, col("moments").alias("_stored"))
        merged = merge_moments(col("_stored"), col("moments"))
        updates = (
            updates.join(existing, store.keys, "left")
            .withColumn("moments", merged)
            .drop("_stored")
        )
    store.upsert(updates, load_id)


def refresh_models(
    store: KeyedTable,
    samples: DataFrame,
    dim: int,
    new_samples: DataFrame | None = None,
) -> None:
    """Refit the groups in ``new_samples`` (all groups by default) on their full ``samples`` and upsert the models.

    Stores ``revision``, ``n``, ``weights`` and ``intercept`` for each group with a unique solution. Samples are
    append-only, so an existing model is replaced only by one fitted on more samples.
    """
    keys = store.keys
    if new_samples is None:
        fits = fit_ols_by_group(samples, dim, keys)
    else:
        changed_keys = materialize(
            valid_samples(new_samples, dim).select(*keys).distinct(), "touched-groups"
        )
        if changed_keys.count() <= MAX_BROADCAST_KEYS:
            fits = fit_ols_by_group(
                samples.join(broadcast(changed_keys), keys, "left_semi"), dim, keys
            )
        else:
            # Aggregating the unchanged groups too is cheaper than shuffling all samples to filter them out.
            fits = fit_ols_by_group(samples, dim, keys).join(
                changed_keys, keys, "left_semi"
            )

    models, revision = get_valid_rows(fits), lit(1)
    if store.exists():
        existing = store.read().select(*keys, "revision", col("n").alias("_stored_n"))
        models = models.join(existing, keys, "left").filter(
            col("n") > zeroifnull("_stored_n")
        )
        revision = coalesce(col("revision") + 1, revision)
    store.upsert(
        models.select(*keys, revision.alias("revision"), "n", "weights", "intercept")
    )
