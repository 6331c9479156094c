"""Counters of a stream before, during and after they are merged.

All counters here are made up for the tests.
"""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import functions as F

from scanlens.plans import jobs
from scanlens.schema import SCAN_LOG
from scanlens.streaming import partials, refresh
from scanlens.streaming.partials import Partials

KIND = Partials(("name",), "day", ("latest",))


def _rows(spark, batch):
    return spark.createDataFrame([(1, "a", 1, batch), (batch % 3, "b", 10, batch)], "day int, name string, n bigint, latest bigint")


def _state(spark, path):
    rows = KIND.read(spark, path)
    return sorted(map(tuple, KIND.merge(rows).select("day", "name", "n", "latest").collect())) if rows is not None else []


def _expected(batches):
    total = {}
    for batch in batches:
        for day, name, n in ((1, "a", 1), (batch % 3, "b", 10)):
            total[day, name] = (total.get((day, name), (0, 0))[0] + n, batch)
    return sorted((*key, *value) for key, value in total.items())


def test_many_batches_leave_few_files_and_count_once(spark, scratch):
    files = []
    for batch in range(13):
        KIND.write(_rows(spark, batch), batch, scratch, 2)
        if batch % 4 == 1:
            KIND.write(_rows(spark, batch), batch, scratch, 2)  # replayed
        files.append(len(glob.glob(f"{scratch}/**/*.parquet", recursive=True)))
    assert _state(spark, scratch) == _expected(range(13))
    assert files[-1] <= max(files[:9]) + 1


@pytest.mark.parametrize("lost", ["the merged table", "its commit", "the batch"])
def test_a_compaction_that_is_cut_short(spark, scratch, monkeypatch, lost):
    for batch in range(3):
        KIND.write(_rows(spark, batch), batch, scratch, 2)
    real = partials.write_version

    def cut_short(rows, folder, through, by):
        if lost == "its commit":  # the second version is written but for its commit
            rows.write.mode("overwrite").parquet(f"{folder}/rows-1")
        elif lost == "the batch":
            real(rows, folder, through, by)
        raise RuntimeError("made up")

    monkeypatch.setattr(partials, "write_version", cut_short)
    with pytest.raises(RuntimeError):
        partials.Partials.write(KIND, _rows(spark, 3), 3, scratch, 0)
    assert _state(spark, scratch) == _expected(range(3))
    monkeypatch.setattr(partials, "write_version", real)
    for batch in (3, 4, 5):
        KIND.write(_rows(spark, batch), batch, scratch, 2)
    assert _state(spark, scratch) == _expected(range(6))


def test_a_reader_keeps_its_rows_while_the_table_is_compacted(spark, scratch):
    for batch in range(3):
        KIND.write(_rows(spark, batch), batch, scratch, 5)
    reader = KIND.read(spark, scratch)
    KIND.write(_rows(spark, 3), 3, scratch, 1)
    assert reader.groupBy().sum("n").first()[0] == 33
    assert _state(spark, scratch) == _expected(range(4))


def test_a_batch_of_the_log_is_not_one_file(spark, scratch, monkeypatch):
    landed = F.timestamp_seconds(F.when(F.col("id") % 50 > 0, F.col("id")))
    rows = spark.range(0, 1200, 1, 4).select(*[(F.col("id") if f.name == "scan_id" else landed if f.name == "loaded_at" else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCAN_LOG])
    rows.repartition(4, "scan_id").write.parquet(f"{scratch}/scan_log.parquet")
    seen = []

    def run_refresh(spark, source, work, **options):
        log = spark.read.schema(SCAN_LOG).parquet(source)
        seen.append((log.count(), log.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]))

    monkeypatch.setattr(refresh, "run_refresh", run_refresh)
    monkeypatch.setattr(refresh, "standing_inventory", lambda *_: None)
    jobs.compact_standing_tables(spark, scratch)
    assert len(seen) == 3 and seen[0][0] < seen[1][0] < seen[2][0] == 1200
    assert max(most for _, most in seen) < 300
