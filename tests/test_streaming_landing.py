"""Streaming detection and ingest: first uploads once, restart without repeats or gaps."""

from __future__ import annotations

import datetime as dt

from tests.compare import assert_frames_match, duck
from veracity.plans import ingest as jobs
from veracity.schemas import LANDING_OBJECT

FIRST_UPLOADS_SQL = """
SELECT object_key, size, last_modified, etag FROM (
  SELECT *, row_number() OVER (PARTITION BY object_key ORDER BY last_modified, etag) AS rk FROM landing_objects)
WHERE rk = 1
"""


def test_landing_file_stream_matches_first_uploads(spark, sf001):
    assert_frames_match(jobs.landing_file_stream(spark, sf001), duck(FIRST_UPLOADS_SQL, sf001))


def test_bronze_stream_holds_first_upload_bytes(spark, odd_root):
    got = jobs.bronze_stream_ingest(spark, odd_root)
    want = duck(
        "SELECT object_key, size, last_modified, content FROM (SELECT *, row_number() OVER "
        "(PARTITION BY object_key ORDER BY last_modified, etag) AS rk FROM landing_objects) WHERE rk = 1",
        odd_root,
    )
    assert_frames_match(got, want)


def _up(key, minute, etag, body):
    return (key, len(body), dt.datetime(2026, 10, 1, 8, minute), etag, body)
