"""Streams give the batch answer, across several batches and across a restart."""

import os

import pytest
from pyspark.sql import functions as F

from actlens.operators import logs
from actlens.plans import streams
from actlens.sinks import files
from actlens.streaming import runner
from tests.conftest import tables


def _log(spark):
    return spark.read.parquet(os.path.join(tables("sf0.001"), "log_messages.parquet"))


def test_running_counts_over_many_batches(spark, scratch):
    log = _log(spark)
    src = f"{scratch}/src"
    log.repartition(5).write.parquet(src)
    out = streams.running_ip_counts_from(spark, src, f"{scratch}/out", f"{scratch}/ck",
                                         trigger=runner.AVAILABLE_NOW, files_per_batch=1)
    batches = spark.read.parquet(f"{scratch}/out").select("batch_id").distinct().count()
    assert batches >= 2
    expected = logs.log_fields(log).groupBy("ip").agg(F.count("*").alias("cnt"))
    assert out.exceptAll(expected).count() == 0 and expected.exceptAll(out).count() == 0


def test_restart_neither_loses_nor_repeats(spark, scratch):
    log = _log(spark)
    src, out, ck = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ck"
    log.filter("msg_offset <= 500").write.mode("append").parquet(src)
    first = streams.running_ip_counts_from(spark, src, out, ck)
    assert first.agg(F.sum("cnt")).first()[0] == logs.log_fields(log.filter("msg_offset <= 500")).count()
    log.filter("msg_offset > 500").write.mode("append").parquet(src)
    final = streams.running_ip_counts_from(spark, src, out, ck)
    expected = logs.log_fields(log).groupBy("ip").agg(F.count("*").alias("cnt"))
    assert final.exceptAll(expected).count() == 0 and expected.exceptAll(final).count() == 0


def test_rolled_files_are_read_once(spark, scratch):
    watch, out, ck = f"{scratch}/watch", f"{scratch}/out", f"{scratch}/ck"
    spark.createDataFrame([("a",), ("",), ("b",)], "value STRING").coalesce(1).write.text(f"{watch}/f1")
    streams.ingest_rolled_files(spark, f"{watch}/*", out, ck)
    spark.createDataFrame([("c",)], "value STRING").coalesce(1).write.text(f"{watch}/f2")
    got = sorted(r["value"] for r in streams.ingest_rolled_files(spark, f"{watch}/*", out, ck).collect())
    assert got == ["", "a", "b", "c"]


def test_one_output_per_batch(spark, scratch):
    import datetime as dt
    import glob
    t0 = dt.datetime(2024, 1, 5, 10, 0, 0)
    rows = [(t0, "x y x"), (t0 + dt.timedelta(seconds=1), "x"), (t0 + dt.timedelta(seconds=3), "y z"),
            (t0 + dt.timedelta(seconds=6), "p  q  r")]
    src = f"{scratch}/src"
    spark.createDataFrame(rows, "received_at TIMESTAMP, value STRING").write.parquet(src)
    lines = spark.readStream.schema("received_at TIMESTAMP, value STRING").parquet(src)
    got = streams.word_counts_per_batch(spark, lines, f"{scratch}/out", f"{scratch}/log", f"{scratch}/ck")
    assert sorted((str(r["batch_start"]), r["word"], r["cnt"]) for r in got.collect()) == [
        ("2024-01-05 10:00:00", "x", 3), ("2024-01-05 10:00:06", "", 2)]
    folders = sorted(p.rsplit("=", 1)[1] for p in glob.glob(f"{scratch}/out/batch_start=*"))
    assert folders == ["2024-01-05T10-00-00", "2024-01-05T10-00-06"]
    text = "".join(open(f).read() for f in glob.glob(f"{scratch}/out/batch_start=2024-01-05T10-00-00/*.csv"))
    assert text.strip() == "x,3"

    spark.createDataFrame([(t0, "y x y")], "received_at TIMESTAMP, value STRING").write.mode("append").parquet(src)
    streams.word_counts_per_batch(spark, lines, f"{scratch}/resumed", f"{scratch}/log", f"{scratch}/ck")
    text = "".join(open(f).read() for f in glob.glob(f"{scratch}/resumed/batch_start=2024-01-05T10-00-00/*.csv"))
    assert sorted(text.split()) == ["x,4", "y,3"]


def test_batch_files_equal_a_partitioned_table(spark, scratch, monkeypatch):
    import glob
    # words and batch names are made up for the test
    words = ["x", "", "a,b", 'say "x"', '"', "#x", "\\", "\t", "x\ny", "x\ry", "\u00a0", "stra\u00dfe", "\u6570\u636e", "null"]
    names = ["2024-01-05T10-00-00", "2024-01-05 10:00:03", "a=b/c%20[d]{e}^'f'", "\u6570", None]
    counts = spark.createDataFrame([(b, w, i + 2) for b in names for i, w in enumerate(words)],
                                   "batch STRING, word STRING, cnt LONG")
    files.write_batch_counts(counts, f"{scratch}/own", "batch")
    monkeypatch.setattr(files, "mounted_folder", lambda *_: None)
    files.write_batch_counts(counts, f"{scratch}/table", "batch")

    def content(folder):
        return {p.rsplit("/", 1)[1]: sorted(b"".join(open(f, "rb").read() for f in glob.glob(f"{glob.escape(p)}/*.csv"))
                                            .split(b"\n")) for p in glob.glob(f"{folder}/batch=*")}

    assert len(content(f"{scratch}/own")) == len(names)
    assert content(f"{scratch}/own") == content(f"{scratch}/table")
    # a single file for each batch, without another for its checksum
    assert {tuple(os.listdir(p)) for p in glob.glob(f"{scratch}/own/batch=*")} == {("counts.csv",)}


def test_batch_files_need_a_new_folder(spark, scratch):
    counts = spark.createDataFrame([("b", "x", 2)], "batch STRING, word STRING, cnt LONG")
    with pytest.raises(FileExistsError):
        files.write_batch_counts(counts, scratch, "batch")


def _in_files(spark, folder, files):
    """The log table in ``files`` files, its rows dealt at random."""
    log = _log(spark).withColumn("part", F.pmod(F.xxhash64("msg_offset"), F.lit(files)))
    for i in range(files):
        log.filter(F.col("part") == i).drop("part").coalesce(1).write.mode("append").parquet(f"{folder}/log_messages.parquet")
    return folder


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _windows(rows, time_col, slide):
    return (rows.groupBy(F.window(time_col, "5 minutes", slide).alias("w"), "url").agg(F.count("*").alias("cnt"))
            .select("w.start", "w.end", "url", "cnt"))


def test_log_time_windows_drop_lines_by_their_own_delay(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "FILES_PER_BATCH", 2)
    got = streams.sliding_url_counts_log_time(spark, _in_files(spark, scratch, 6))
    parsed = logs.parse_access_log(_log(spark), keep=("ingest_ts",)).filter("ts is not null")
    in_time = parsed.filter("unix_micros(ingest_ts) - unix_micros(ts) <= 600000000")
    assert 0 < in_time.count() < parsed.count()
    assert _same(got, _windows(in_time, "ts", "1 minute"))


def test_a_checkpoint_tells_counts_and_stays_fit_for_a_restart(spark, scratch):
    log = _log(spark)
    middle = log.agg(F.percentile_approx("msg_offset", 0.5)).first()[0]
    parts = [log.filter(F.col("msg_offset") <= middle), log.filter(F.col("msg_offset") > middle)]
    for i, part in enumerate(parts):
        part.write.mode("append").parquet(f"{scratch}/source")
        counted = streams.running_ip_counts_from(spark, f"{scratch}/source", f"{scratch}/out", f"{scratch}/ck")
        held = streams.counts_in_checkpoint(spark, f"{scratch}/ck")
        assert sorted(map(tuple, held.collect())) == sorted(map(tuple, counted.select("ip", "cnt").collect()))
    assert held.agg(F.sum("cnt")).first()[0] == logs.log_fields(log).count()


def test_traffic_report_sets_lines_aside_and_resumes(spark, scratch):
    # all log lines are made up for the test
    def line(ip, time, status=200, size="10"):
        return f'{ip} - - [{time}] "GET /a HTTP/1.1" {status} {size} shop "-" "Agent/1 x" "-"'

    good = line("10.0.0.1", "16/Mar/2026:10:00:00 +0000")
    runs = [[(1, good), (1, good), (2, "no log line"), (3, line("10.0.0.1", "31/Feb/2026:10:00:00 +0000"))],
            [(1, good), (4, line("10.0.0.2", "17/Mar/2026:01:00:00 +0200", 404, "-")), (5, "")]]
    for n, rows in enumerate(runs):
        spark.createDataFrame(rows, "msg_offset LONG, value STRING").write.parquet(f"{scratch}/src/p{n}")
        log = spark.readStream.schema("msg_offset LONG, value STRING").parquet(f"{scratch}/src/*")
        report = streams.traffic_report(log, f"{scratch}/requests", f"{scratch}/aside", f"{scratch}/ck").collect()
        assert [(str(r["day"]), *tuple(r)[1:]) for r in report] == [("2026-03-16", "shop", n + 1, n + 1, 10, n)]
    aside = spark.read.parquet(f"{scratch}/aside").select("msg_offset", "value").collect()
    assert sorted(map(tuple, aside)) == runs[0][2:]
