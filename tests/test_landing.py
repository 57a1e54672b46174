import time

import pytest
from pyspark.sql import functions as F

from eventlens.operators.recovery import read_archive
from eventlens.sources.landing import compare_with_archive, content_lines, drop_content_lines, landing_text, read_landing
from eventlens.sources.versions import publish, read_published
from eventlens.streaming.landing import add_new_lines, start_landing_load

# Made-up file contents: carriage returns, blank lines, a byte order mark, unfinished last lines.
FILES = {
    "landing/dt=2026-03-10/gw-a 1+2%.jsonl": '{"a": 1}\r\n\n  \n{"b": "ü x"}\n',
    "landing/dt=2026-03-10/cut.jsonl": '{"a": 1}\n{"b": ',
    "landing/dt=2026-03-11/marked.jsonl": "﻿x\ny",
    "landing/dt=2026-03-11/marked-whole.jsonl": "﻿x\n",
    "landing/dt=2026-03-11/empty.jsonl": "",
    "landing/feed.jsonl": "\n",
    "landing/long.jsonl": "".join(f"line {i} {'.' * (i % 50)}\n" for i in range(5000)) + "end",
}


def write_files(folder, files):
    for source, content in files.items():
        path = folder / source
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
    return str(folder)


def lines_of(content):
    """Lines of a text and whether a line feed ends each."""
    *ended, last = content.split("\n")
    return [(raw, True) for raw in ended] + ([(last, False)] if last else [])


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_lines_are_numbered_across_splits(spark, tmp_path, small_splits):
    found = read_landing(spark, write_files(tmp_path / "in", FILES)).collect()
    want = {(source, i, *line) for source, content in FILES.items() for i, line in enumerate(lines_of(content), 1)}
    assert len(found) == len(want) and {(r.source, r.line, r.raw, r.ended) for r in found} == want


def test_comparison_covers_both_sides_of_delivered_files(spark, tmp_path):
    archive = [("landing/dt=2026-03-10/cut.jsonl", 1, '{"a": 1}'), ("landing/dt=2026-03-10/cut.jsonl", 2, '{"b": 2}'), ("landing/dt=2026-03-10/cut.jsonl", 3, ""),
               ("landing/dt=2026-03-11/empty.jsonl", 1, "gone"), ("landing/elsewhere.jsonl", 1, "x")]
    folder = write_files(tmp_path / "in", {s: c for s, c in FILES.items() if "cut" in s or "empty" in s or "feed" in s})
    found = compare_with_archive(spark, folder, spark.createDataFrame(archive, "source string, line long, raw string")).collect()
    assert {(r.source.rsplit("/")[-1], r.line, r.raw, r.status) for r in found} == {
        ("cut.jsonl", 1, '{"a": 1}', "same"), ("cut.jsonl", 2, '{"b": ', "changed"), ("cut.jsonl", 3, None, "missing"),
        ("empty.jsonl", 1, None, "missing"), ("feed.jsonl", 1, "", "new")}


def test_a_stopped_run_leaves_the_old_version(spark, tmp_path):
    root = str(tmp_path / "result")
    table = lambda n: spark.range(n).selectExpr("id", "id % 2 AS part")
    with pytest.raises(Exception):
        read_published(spark, root, "a")
    assert publish(spark, root, {"a": table(3), "b": table(0)}, {"a": ["part"], "b": ["part"]}) == 1
    old = read_published(spark, root, "a")
    failing = spark.range(5).selectExpr("id", "assert_true(id < 3) AS part")
    with pytest.raises(Exception):
        publish(spark, root, {"a": table(9), "b": failing})
    assert read_published(spark, root, "a").count() == 3 and read_published(spark, root, "b").count() == 0
    assert publish(spark, root, {"a": table(7)}) == 2
    assert read_published(spark, root, "a").count() == 7 and old.count() == 3
    assert read_published(spark, root, "a").columns == ["id", "part"]


def test_stream_archives_each_line_once(spark, tmp_path):
    drop, archive, checkpoint = (str(tmp_path / name) for name in ("drop", "archive", "checkpoint"))
    known = spark.createDataFrame([("landing/dt=2026-03-10/a.jsonl", 1)], "source string, line long")

    def deliver(name, files):
        write_files(tmp_path / "drop" / name, files)
        start_landing_load(spark, drop, archive, checkpoint, before=known, available_now=True).awaitTermination()
        return {(r.source[8:], r.line, r.raw, str(r.ingest_date)) for r in read_archive(spark, archive).collect()}

    first = deliver("1", {"landing/dt=2026-03-10/a.jsonl": "old\n\nhalf", "landing/b.jsonl": "x\r\n"})
    assert first == {("dt=2026-03-10/a.jsonl", 2, "", "2026-03-10"), ("b.jsonl", 1, "x\r", "None")}
    # The file has grown, the other one now differs and is not read again; both come twice.
    grown = {"landing/dt=2026-03-10/a.jsonl": "old\n\nhalf done\nmore", "landing/b.jsonl": "changed\n"}
    second = first | {("dt=2026-03-10/a.jsonl", 3, "half done", "2026-03-10")}
    assert deliver("2", grown) == second
    assert deliver("3", grown) == second
    assert read_archive(spark, archive).count() == 3

    # A batch that is run again adds only what is missing.
    add_new_lines(landing_text(spark.read, drop), drop, archive)
    assert read_archive(spark, archive).count() == 4


def test_long_files_lose_lines_in_linear_time(spark):
    n = 30_000
    content = "".join(f"line {i} {'x' * 100}\n" for i in range(1, n + 1)) + "rest"
    files = spark.createDataFrame([("f", content), ("g", "a\n\nb\n"), ("h", "")], "source string, content string")
    gone = spark.range(2, n + 1, 2).select(F.lit("f").alias("source"), F.col("id").alias("line")).union(spark.sql("SELECT 'g', 3L"))
    begun = time.monotonic()
    assert dict(content_lines(files).groupBy("source").count().collect()) == {"f": n + 1, "g": 3}
    left = dict(drop_content_lines(files, gone).collect())
    assert time.monotonic() - begun < 30
    assert left == {"f": "".join(content.splitlines(True)[::2]), "g": "a\n\n", "h": ""}
