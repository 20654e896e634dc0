"""Archives written and read back, on pages the test makes up."""

import base64
import hashlib

from wakewatch.llm import warc
from wakewatch.session import scratch_path


def test_round_trip(spark):
    html = [None, "", "<p>ä</p>" * 50_000, "same", "same", *[f"<html><title>{k}</title>{'x y ' * (k % 40)}</html>" for k in range(300)], "same"]
    rows = [(k, f"http://x.example/{k}\r\n", h, "clash") for k, h in enumerate(html)] + [(None, None, "no key", "clash"), (7, "u", html[7], "clash")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string").repartition(2)
    for archive_bytes in (256 << 20, 1):
        path = scratch_path(spark, "test_warc")
        warc.write_archives(pages, path, "2025-01-01T00:00:00Z", archive_bytes=archive_bytes, training_bytes=2_000)
        found = warc.read_archives(spark, path).collect()
        assert len(found) == len(rows)
        for r in found:
            payload = ("no key" if r.page_id is None else html[r.page_id] or "").encode()
            assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
            assert r.payload_bytes == len(payload)
            first = None if r.page_id is None else next(k for k, h in enumerate(html) if (h or "").encode() == payload)
            assert r.refers_to == (None if first == r.page_id else first)
            assert r.record_type == ("response" if r.refers_to is None else "revisit")
            assert r.payload == (payload if r.refers_to is None else None)


def test_empty_table(spark):
    path = scratch_path(spark, "test_warc")
    warc.write_archives(spark.createDataFrame([], "page_id bigint, url string, html string"), path, "2025-01-01T00:00:00Z")
    assert warc.read_archives(spark, path).count() == 0
