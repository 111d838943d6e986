"""Streaming and incremental audiences on small landing folders the tests write.

Each check compares the streamed result with the batch result over the same
rows, and restarts a stopped query on its checkpoint to show that nothing is
lost or counted twice.
"""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from helpers import rule_set
from pyspark.sql import functions as F
from visitlens.operators.visits import audit_clicks
from visitlens.plans.reports import category_audience, run_category_audience
from visitlens.sources.tables import click_lines
from visitlens.streaming import history
from visitlens.streaming.queries import (
    RejectionStream,
)
from visitlens.streaming.sources import landed_click_files

T = "\t"
HOUR = 3600
DAY = 86400
BASE = 1793491200  # 2026-11-01T00:00:00Z


def _deliveries():
    """Five delivered files, each a list of lines; the fourth is two days late and has odd rows."""
    def line(uid, host, seconds):
        return f"{uid}{T}http://{host}/x{T}{T}{seconds}{T}t{T}"

    files = []
    for d in range(5):
        rows = [line("u1", "n.test", BASE + d * DAY + 10), line("u2", "v.test", BASE + d * DAY + HOUR)]
        rows.append(line("u3", "n.test", BASE + d * DAY + 2 * HOUR))
        files.append(rows)
    files[3] += [line("late", "n.test", BASE + 10), "", f"bad{T}https://n.test/{T}{T}1", files[3][0]]
    return files


@pytest.fixture(scope="module")
def rules(spark):
    return rule_set(spark, [f"n.test{T}news", f"v.test{T}video"])


def _land(spark, folder, files, which):
    """Write the chosen deliveries as Parquet files stamped with their delivery times."""
    os.makedirs(folder, exist_ok=True)
    for i in which:
        name = f"/logs/dt=2026-11-0{i + 1}/urldatav2-r-0000{i}"
        stamp = dt.datetime.fromtimestamp(BASE + (i + 1) * DAY + 600, dt.timezone.utc)
        n = len(files[i])
        table = pa.table(
            {
                "file_name": pa.array([name] * n, pa.string()),
                "byte_offset": pa.array([k * 100 for k in range(n)], pa.int64()),
                "file_time": pa.array([stamp] * n, pa.timestamp("us", tz="UTC")),
                "line": pa.array(files[i], pa.string()),
            }
        )
        target = f"{folder}/file-{i}.parquet"
        pq.write_table(table, target)
        os.utime(target, (BASE + (i + 1) * DAY + 600, BASE + (i + 1) * DAY + 600))


def _batch_clicks(spark, files, which):
    stamp = lambda i: dt.datetime.fromtimestamp(BASE + (i + 1) * DAY + 600, dt.timezone.utc)
    rows = [(f"f{i}", k, stamp(i), text) for i in which for k, text in enumerate(files[i])]
    return spark.createDataFrame(rows, "file_name string, byte_offset bigint, file_time timestamp, line string")


def _pairs(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_history_of_many_batches_lies_in_few_folders(spark, tmp_path, monkeypatch):
    rows = history.BatchHistory(str(tmp_path), "n bigint")
    assert all(len(rows.folders_before(n)) <= 15 * 5 for n in (0, 1, 15, 16, 17, 255, 1_000_000, 1_048_575))
    monkeypatch.setattr(history, "MERGED", 3)
    numbers = lambda df: sorted(r.n for r in df.collect())
    # The first batch has nothing to write; the eighth and ninth run twice.
    for batch in [1, 2, 3, 4, 5, 6, 7, 7, 8, 8, 9, 10]:
        assert numbers(rows.before(spark, batch)) == list(range(1, batch))
        rows.write(spark.range(batch, batch + 1).toDF("n"), batch)
    assert len(rows.folders_before(11)) == 3
    assert numbers(rows.of(spark, 10)) == [10]
    # Merging leaves out what is no longer needed.
    rows.write(spark.range(11, 12).toDF("n"), 11, F.col("n") > 9)
    assert numbers(rows.before(spark, 12)) == [*range(1, 9), 10, 11]


def test_rejection_stream_matches_audit(spark, rules, tmp_path):
    files = _deliveries()
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    _land(spark, landing, files, [0, 1, 2])
    stream = RejectionStream(state)
    stream.start(landed_click_files(spark, landing, 1), rules).awaitTermination()
    _land(spark, landing, files, [3, 4])
    stream.start(landed_click_files(spark, landing, 1), rules).awaitTermination()
    got = sorted(r.reason for r in stream.quarantine(spark).collect())
    expected = sorted(r.reason for r in audit_clicks(_batch_clicks(spark, files, range(5)), rules).collect())
    assert got == expected == ["bad_url", "short_line"]


def test_text_landing_source_reads_every_line(spark, tmp_path):
    from visitlens.streaming.sources import landed_log_lines

    landing = tmp_path / "text-landing"
    (landing / "d1").mkdir(parents=True)
    (landing / "d1" / "urldatav2-r-00000").write_text("a\tb\nc\n", encoding="utf-8")
    (landing / "d1" / "urldatav2-r-00001").write_text("d\n", encoding="utf-8")
    seen = []

    def keep(batch, batch_id):
        seen.extend((r.file_name.rsplit("/", 1)[-1], r.line) for r in batch.collect())

    query = (
        landed_log_lines(spark, str(landing), 1)
        .writeStream.option("checkpointLocation", str(tmp_path / "ck"))
        .foreachBatch(keep)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert sorted(seen) == [("urldatav2-r-00000", "a\tb"), ("urldatav2-r-00000", "c"), ("urldatav2-r-00001", "d")]
