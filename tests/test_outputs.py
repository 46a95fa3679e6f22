"""Tests that overwriting output archives the previous files instead of deleting them."""

import pytest
from pyspark.sql.functions import expr, lit

import densefit
from densefit.sources.model_files import save_model_table
from densefit.sources.quarantine import write_with_quarantine
from densefit.sources.workspace import write_table
from tests.support import assert_rows, create_points_df

WRITERS = {
    "table": write_table,
    "model": save_model_table,
    "screened": lambda df, path, **options: write_with_quarantine(
        df.withColumn("status", lit("ok")), path, **options
    ),
    "text": densefit.write_text_points,
    "packed": lambda df, path, **options: densefit.write_binary_points(
        df, path, 1, True, **options
    ),
}


def parts(folder, hidden: bool = False) -> list[bytes]:
    """Return the sorted contents of the current part files under ``folder``, or the superseded ones if ``hidden``."""
    return sorted(
        file.read_bytes()
        for file in folder.rglob("part-*")
        if ("_superseded" in file.parts) == hidden
    )


@pytest.mark.parametrize("write", WRITERS.values(), ids=WRITERS)
def test_failed_write_preserves_output_and_overwrite_archives_it(
    spark, tmp_path, write
):
    path = f"{tmp_path}/a b%20c"
    new_df = create_points_df(spark, [[3.0]])
    write(create_points_df(spark, [[1.0], [2.0]]), path, overwrite=True)
    old_parts = parts(tmp_path)

    failing_df = new_df.withColumn(
        "features", expr("if(id < 0, features, raise_error('made up'))")
    )
    with pytest.raises(Exception, match="made up"):
        write(failing_df, path, overwrite=True)
    with pytest.raises(Exception, match="already"):
        write(new_df, path)
    assert (parts(tmp_path), parts(tmp_path, hidden=True)) == (old_parts, [])

    write(new_df, path, overwrite=True)
    assert (
        parts(tmp_path, hidden=True) == old_parts != parts(tmp_path / "a b%20c") != []
    )


def test_readers_see_only_new_output_even_when_cached(spark, tmp_path):
    old_df = create_points_df(spark, [[1.0], [2.0]])
    new_df = create_points_df(spark, [[3.0]])
    cached_df = write_table(old_df, f"{tmp_path}/table").cache()
    assert cached_df.count() == 2
    assert_rows(write_table(new_df, f"{tmp_path}/table", overwrite=True), [(0, [3.0])])
    cached_df.unpersist()

    for points_df in (old_df, new_df):
        densefit.write_binary_points(
            points_df, f"{tmp_path}/packed", 1, True, overwrite=True
        )
    assert_rows(
        densefit.read_binary_points(spark, f"{tmp_path}/packed", 1, True), [(0, [3.0])]
    )
