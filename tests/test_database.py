"""Key ranges hold every row once, and the conditions built from them select just those rows."""

import pytest

from cinedex.sources.database import SPLIT_KEYS, key_ranges, range_predicate, write_snapshot
from cinedex.session import new_workspace
from golden import catalogue


@pytest.mark.parametrize("max_rows", [1, 7, 1000])
def test_ranges_hold_every_row_once(spark, max_rows):
    keys = [f"k{i:02d}" for i in range(40)] + ["k11"] * 30 + ["o'k"] * 3 + ["é", None, None]
    table = spark.createDataFrame([(k,) for k in keys], "id string").repartition(5)
    ranges = key_ranges(table, "id", max_rows).orderBy("lower").collect()
    assert ranges[0]["lower"] is None and ranges[-1]["upper"] is None
    assert [r["upper"] for r in ranges[:-1]] == [r["lower"] for r in ranges[1:]]
    assert len(ranges) <= 2 * len(keys) / max_rows + 1
    assert sum(r["rows"] for r in ranges) == len(keys)
    for r in ranges[::5] + ranges[-1:]:
        held = [row["id"] for row in table.where(range_predicate("id", r["lower"], r["upper"])).collect()]
        assert len(held) == r["rows"]
        assert len(held) <= max_rows or len(set(held)) == 1


def test_empty_table_has_one_open_range(spark):
    ranges = key_ranges(spark.createDataFrame([], "id string"), "id").collect()
    assert [tuple(r) for r in ranges] == [(None, None, 0)]


def test_snapshot_equals_the_source(spark):
    source, folder = catalogue(spark), new_workspace(spark, "test-snapshot")
    ranges = write_snapshot(source, folder, 2).collect()
    for name in SPLIT_KEYS:
        table, stored = getattr(source, name), spark.read.parquet(f"{folder}/{name}.parquet")
        assert table.exceptAll(stored).isEmpty() and stored.exceptAll(table).isEmpty()
        assert sum(r["rows"] for r in ranges if r["source"] == name) == table.count()
