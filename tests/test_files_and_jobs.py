"""Text sources and sinks, and the end-to-end jobs, on small files the tests write."""

import pytest
from pyspark.sql import functions as F

from visitlens.plans import jobs
from visitlens.sources.tsv import write_tsv

T = "\t"
DAY = 86400


def _write(path, text, mode="w"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, mode, encoding="utf-8", newline="") as out:
        out.write(text)
    return str(path)


def test_write_tsv_partitions_sorts_and_refuses_existing(spark, tmp_path):
    keys = [(f"k{i:02d}", i) for i in range(40)] + [("体育 ", 7), ('q"uote', 1)]
    df = spark.createDataFrame(keys, "category string, users bigint")
    out = str(tmp_path / "out")
    write_tsv(df, out, "category", 3)
    files = sorted(p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-"))
    assert 1 <= len(files) <= 3
    seen = []
    for f in files:
        lines = f.read_text(encoding="utf-8").splitlines()
        file_keys = [line.split("\t")[0] for line in lines]
        assert file_keys == sorted(file_keys, key=lambda k: k.encode("utf-8"))
        seen += lines
    assert sorted(seen) == sorted(f"{k}\t{v}" for k, v in keys)
    with pytest.raises(Exception):
        write_tsv(df, out, "category", 3)
    with pytest.raises(ValueError):
        write_tsv(df, str(tmp_path / "zero"), "category", 0)


def _log(tmp_path):
    lines = []
    for uid, days in (("u1", 3), ("u2", 2), ("u3", 4)):
        for d in range(days):
            lines.append(f"{uid}{T}http://n.test/a{T}{T}{d * DAY + 5}{T}title{T}")
    lines += ["", f"short{T}line", f"u4{T}https://n.test/{T}{T}5", f"u5{T}http://other.test/{T}{T}5"]
    log = _write(tmp_path / "in" / "urldatav2-r-00000", "\n".join(lines) + "\n")
    rules = _write(tmp_path / "rules.txt", f"n.test{T}news\n*.other.test{T}misc\n")
    return log, rules


def test_category_audience_job(spark, tmp_path):
    log, rules = _log(tmp_path)
    out = str(tmp_path / "audience")
    rows = jobs.category_audience_job(spark, [log], rules, out, 2).collect()
    assert {(r.category, r.users) for r in rows} == {("news", 2)}
    with pytest.raises(FileExistsError):
        jobs.category_audience_job(spark, [log], rules, out, 2)
    with pytest.raises(ValueError):
        jobs.category_audience_job(spark, [], rules, str(tmp_path / "x"), 2)
    with pytest.raises(ValueError):
        jobs.category_audience_job(spark, [log], rules, str(tmp_path / "y"), 0)
    with pytest.raises(Exception):
        jobs.category_audience_job(spark, [log], str(tmp_path / "no-rules.txt"), str(tmp_path / "z"), 1)


def test_user_count_job(spark, tmp_path):
    log, _ = _log(tmp_path)
    out = str(tmp_path / "users")
    assert jobs.user_count_job(spark, [log], out).first().users == 5
    assert (tmp_path / "users").is_dir()
    empty = _write(tmp_path / "empty" / "log", "\n")
    assert jobs.user_count_job(spark, [empty], str(tmp_path / "users0")).first().users == 0


def test_count_merge_job(spark, tmp_path):
    # Made-up merge input covering every kind of line.
    text = f"news{T}u1\nnews{T}u1\nnews{T}7\nvideo{T}u2\n40\n 5\t\n-2\n1{T}58\njunk\na{T}b{T}c\n\n1.5\n0x10\n"
    src = _write(tmp_path / "merge" / "part-00000", text)
    rows = jobs.count_merge_job(spark, [src], str(tmp_path / "merged"), 2).collect()
    assert {(r.category, r.users) for r in rows} == {("news", 3), ("video", 1), ("AllUIDCount", 43), ("1", 1)}


def test_audience_with_total_job_publishes_three_outputs(spark, tmp_path):
    log, rules = _log(tmp_path)
    out = tmp_path / "combined"
    rows = jobs.audience_with_total_job(spark, [log], rules, str(out), 2).collect()
    assert {(r.category, r.users) for r in rows} == {("news", 2), ("AllUIDCount", 5)}
    pairs = sorted(spark.read.text(str(out / "habitual_pairs")).collect())
    assert [p.value for p in pairs] == [f"news{T}u1", f"news{T}u3"]
    assert [r.value for r in spark.read.text(str(out / "user_total")).collect()] == ["5"]


def test_ingest_writes_typed_clicks_and_quarantine(spark, tmp_path):
    from helpers import click_table, rule_set

    lines = [f"u1{T}http://n.test/{T}r{T}86400{T}t", "", f"a{T}b", f"u2{T}https://n.test/{T}r{T}x"]
    clicks = click_table(spark, lines)
    out = str(tmp_path / "ingested")
    jobs.ingest_click_lines(clicks, rule_set(spark, [f"n.test{T}news"]), out)
    typed, quarantine = jobs.read_ingested(spark, out)
    assert typed.count() + quarantine.count() == len(lines)
    assert {r.reason for r in quarantine.collect()} == {"short_line"}
    first = typed.where(F.col("uid") == "u1").first()
    assert (first.host, first.category, first.match_kind, str(first.day)) == ("n.test", "news", "exact", "1970-01-02")
