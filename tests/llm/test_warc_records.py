"""Tests for WARC record parsing. The corrupt record is synthetic test data."""

import io

import pytest

from starsift.llm import warc_records


def make_warc_stream(content_length, block):
    header = b"WARC/1.1\r\nContent-Length: %d\r\n\r\n" % content_length
    return io.BufferedReader(io.BytesIO(header + block + b"\r\n\r\n"))


def test_oversized_content_length_raises_truncation_error():
    with pytest.raises(ValueError, match="cut off"):
        list(warc_records.read_records(make_warc_stream(1 << 60, b"short")))


def test_block_spanning_multiple_reads_is_complete(monkeypatch):
    monkeypatch.setattr(warc_records, "BYTES_PER_READ", 3)
    ((_, block),) = warc_records.read_records(make_warc_stream(10, b"0123456789"))
    assert block == b"0123456789"
