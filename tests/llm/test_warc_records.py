"""WARC records as another reader would take them apart. All pages are made up for the test."""

from __future__ import annotations

import glob
import io
import re
from datetime import UTC, datetime
from http.client import HTTPResponse

import zstandard

from farelab.llm.store import new_folder
from farelab.llm.warc import read_archives, write_archives

MANDATORY = {"WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length"}


class Sent(io.BytesIO):
    """Bytes that stand for a connection."""

    def makefile(self, *_):
        return self


def records(data: bytes) -> list[tuple[dict[str, str], bytes]]:
    """All records of an unpacked archive, read by the lengths that they state."""
    found = []
    while data:
        head, _, data = data.partition(b"\r\n\r\n")
        version, *lines = head.decode().split("\r\n")
        fields = dict(re.fullmatch("([^:]+): ?(.*)", line).groups() for line in lines)
        length = int(fields["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        found.append((fields, data[:length]))
        data = data[length + 4 :]
    return found


def test_records_are_whole_http_responses(spark):
    html = {1: "<p>a</p>\r\n\r\nb" * 20, 2: "<p>a</p>\r\n\r\nb" * 20, 3: "", 4: "Größe\r\n\r\n", 5: None}
    pages = spark.createDataFrame([(i, f"http://x/{i}", t, "x") for i, t in html.items()], "page_id int, url string, html string, payload string")
    folder = new_folder(spark, "test_records")
    index = write_archives(pages, folder, captured=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC))
    found = {}
    for bundle in glob.glob(f"{folder}/*.zst"):
        with open(bundle, "rb") as source:
            whole = zstandard.ZstdDecompressor().stream_reader(source, read_across_frames=True).read()
        found |= {int(f["WARC-Record-ID"][12:-1]): (f, block) for f, block in records(whole)}
    assert sorted(found) == [1, 2, 3, 4, 5]
    for page_id, (fields, block) in found.items():
        assert fields.keys() >= MANDATORY and fields["WARC-Date"] == "2024-05-06T07:08:09Z"
        if page_id == 2:
            assert fields["WARC-Type"] == "revisit" and fields["WARC-Refers-To"] == found[1][0]["WARC-Record-ID"] and not block
            continue
        response = HTTPResponse(Sent(block))
        response.begin()
        assert response.status == 200 and response.read() == (html[page_id] or "").encode()
    assert {r.record_id: r.payload for r in read_archives(index).collect()} == {
        i: None if i == 2 else (t or "").encode() for i, t in html.items()
    }


def test_no_pages_write_no_bundle(spark):
    folder = new_folder(spark, "test_records")
    index = write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert index.count() == 0 and not glob.glob(f"{folder}/*.zst")
