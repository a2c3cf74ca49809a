"""Landing zone, bronze copy, CSV parsing, silver, gold and CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest

from tests.compare import assert_frames_match, duck
from veracity.operators.clean import SILVER_SQL
from veracity.plans import ingest as jobs
from veracity.schemas import LANDING_OBJECT
from veracity.sources import landing as lz
from veracity.sources import sinks


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_bronze_copy_is_the_latest_upload_of_every_key(spark, data_root, which):
    root = str(data_root / which)
    assert_frames_match(jobs.landing_to_bronze(spark, root), duck(lz.LANDING_TO_BRONZE_SQL, root))


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_manifest_lists_every_current_object(spark, data_root, which):
    root = str(data_root / which)
    got = jobs.ingest_manifest(spark, root).collect()[0]
    want = duck(lz.INGEST_MANIFEST_SQL, root).iloc[0]
    assert got.files_processed == want.files_processed and got.total_size == want.total_size
    assert [tuple(f) for f in got.files] == [(f["original_name"], f["bronze_name"], f["size"]) for f in want.files]


def test_manifest_of_an_empty_landing_zone(spark):
    empty = spark.createDataFrame([], "object_key string, bronze_key string, size long, content binary")
    got = lz.ingest_manifest(empty).collect()[0]
    assert (got.files_processed, got.total_size, got.files) == (0, 0, [])


def _upload(key, text, minute, etag="e"):
    data = text.encode("utf-8") if text is not None else b""
    return (key, len(data), dt.datetime(2026, 10, 1, 12, minute), etag, data)


def _brute_parse(data: bytes):
    text = data.decode("utf-8-sig")
    rows = list(csv.reader(io.StringIO(text, newline="")))
    out = []
    for values in [r for r in rows[1:] if r]:
        out.append(tuple(None if v in lz.NULL_TOKENS else v for v in (values + [None] * 4)[:4]))
    return out


def test_csv_parsing_of_landing_objects(spark):
    # Made-up landing uploads for the test: quoting, CR LF, null tokens, odd names, re-uploads.
    tricky = 'title,text,subject,date\r\n"Quote ""inside""","multi\r\nline, with comma",News,"Dec 4, 2017"\r\n'
    tricky += 'NA, padded ,N/A,\r\n\r\nplain,"back\\\\slash",null,2017-12-04\r\n'
    uploads = [
        _upload("in/fake_a.csv", tricky, 1),
        _upload("in/TRUE_b.csv", "title,text,subject,date\nT,x,politicsNews,4-Dec-17\n", 2),
        _upload("in/true_c.csv", "title,text,subject,date\nold,version,News,\n", 3, "a"),
        _upload("in/true_c.csv", "title,text,subject,date\nnew,version,News,\n", 9, "b"),
        _upload("in/deep/er/fake_header_only", "title,text,subject,date\n", 4),
        _upload("in/fake_empty.csv", None, 5),
        _upload("in/_fake_hidden.csv", "title,text,subject,date\nh,x,News,\n", 6),
        _upload("in/notes.txt", "just a note", 7),
        _upload("in/.true_dot.csv", "title,text,subject,date\nd,x,News,\n", 8),
    ]
    landing = spark.createDataFrame(uploads, LANDING_OBJECT)
    got = lz.read_landing_articles(lz.current_objects(landing)).collect()
    by_key = {}
    for r in got:
        by_key.setdefault(r.object_key, []).append(r)
    assert set(by_key) == {"in/fake_a.csv", "in/TRUE_b.csv", "in/true_c.csv"}
    fake = sorted(by_key["in/fake_a.csv"], key=lambda r: r.record_no)
    assert [r.record_no for r in fake] == [1, 2, 3]
    assert [(r.title, r.text, r.subject, r.date) for r in fake] == _brute_parse(tricky.encode())
    assert fake[0].title == 'Quote "inside"' and fake[0].text == "multi\r\nline, with comma"
    assert fake[1].title is None and fake[1].text == " padded " and fake[1].subject is None and fake[1].date is None
    assert {r.label for r in fake} == {0} and {r.label for r in by_key["in/TRUE_b.csv"]} == {1}
    assert [r.title for r in by_key["in/true_c.csv"]] == ["new"]


def test_bronze_keeps_every_object_byte_for_byte(spark):
    uploads = [_upload("a/_x", "one", 1), _upload("a/.y.csv", None, 2), _upload("a/z", "first", 3, "1"), _upload("a/z", "second", 4, "2")]
    landing = spark.createDataFrame(uploads, LANDING_OBJECT)
    got = {r.object_key: (r.bronze_key, r.size, bytes(r.content)) for r in lz.bronze_copy(landing).collect()}
    assert got == {"a/_x": ("a/_x", 3, b"one"), "a/.y.csv": ("a/.y.csv", 0, b""), "a/z": ("a/z", 6, b"second")}


@pytest.mark.parametrize("name", ["build_silver", "publish_gold", "export_enriched_csv"])
def test_written_tables_equal_the_silver_rows(spark, sf001, name):
    assert_frames_match(getattr(jobs, name)(spark, sf001), duck(SILVER_SQL, sf001))


def test_publish_twice_replaces_the_table(spark, sf001):
    first = jobs.publish_gold(spark, sf001).count()
    second = jobs.publish_gold(spark, sf001)
    assert second.count() == first
    assert spark.table("gold.news_dataset").count() == first


def test_silver_load_report(spark, sf001):
    assert_frames_match(jobs.silver_load_report(spark, sf001), duck(sinks.SILVER_LOAD_REPORT_SQL, sf001))


def test_csv_export_keeps_nulls_empties_and_awkward_text(spark, tmp_path):
    # Made-up rows with the characters that break naive CSV writers.
    rows = [("", None, ' "q" ', "a,b\r\nc"), (None, "", "back\\slash\\", "  ")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    sinks.export_csv(df, str(tmp_path / "out"))
    back = sinks.read_csv_export(spark, str(tmp_path / "out"), df.schema)
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_landing_to_gold_equals_silver_of_the_parsed_files(spark, sf001):
    from veracity.operators.clean import build_silver

    gold = jobs.landing_to_gold(spark, sf001)
    arts = jobs.read_landing_articles(spark, sf001)
    cols = ["title", "text", "subject", "date"]
    want = build_silver(arts.where("label = 0").select(*cols), arts.where("label = 1").select(*cols))
    assert sorted(map(tuple, gold.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert spark.table("gold.news_dataset").count() == gold.count()


def test_tables_hold_the_newest_run_only(spark, sf001, data_root):
    for job, table in ((jobs.landing_to_bronze, jobs.BRONZE_TABLE), (jobs.build_silver, jobs.SILVER_TABLE)):
        job(spark, sf001)
        newest = job(spark, str(data_root / "sf0.001"))
        assert sorted(spark.table(table).collect(), key=str) == sorted(newest.collect(), key=str)
