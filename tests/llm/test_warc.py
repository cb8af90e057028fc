"""Tests for WARC reading and writing, using synthetic pages and corrupt archives."""

import base64
import gzip
import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries, warc_records
from starsift.llm.warc import read_warc, resolve_revisits, write_warc
from starsift.sources.scratch import materialize
from tests.llm.corpus import generate_text, write_corpus
from tests.support import assert_same_rows, frame, as_tuples, read_table_records

PAGE_SCHEMA = "page_id long, url string, html string"
WARC_INJECTION_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\0é😀"


def build_expected_rows(pages):
    first_id_by_payload = {}
    for page in sorted(pages, key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_ref = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page["page_id"], len(payload), digest, *type_and_ref, None


def make_warc_record(block, **fields):
    field_lines = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in fields.items()
    )
    folded_field = "Content-Type:\r\n application/http\r\n"
    header = (
        f"WARC/1.0\r\n{field_lines}{folded_field}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def test_pages_round_trip(spark, any_corpus):
    actual = queries.archive_pages(spark, any_corpus).drop("segments")
    assert_same_rows(
        actual, list(build_expected_rows(read_table_records(any_corpus, "pages")))
    )


def test_duplicate_payloads_become_revisits_of_lowest_page_id(unbroadcast, tmp_path):
    texts = [
        None,
        "",
        WARC_INJECTION_PAYLOAD,
        WARC_INJECTION_PAYLOAD,
        *[generate_text(0, 20_000)] * 5,
        "single",
    ]
    tables = write_corpus(
        tmp_path, pages=[(5 - i, "//a b\r\n\r\n", text) for i, text in enumerate(texts)]
    )
    actual = queries.archive_pages(unbroadcast, tables).drop("segments")
    assert_same_rows(
        actual, list(build_expected_rows(read_table_records(tables, "pages")))
    )


def test_segments_are_reassembled_across_files(spark, tmp_path):
    long_html = generate_text(1, 400) + WARC_INJECTION_PAYLOAD
    folder = f"{tmp_path}/two words"
    pages = [
        (1, None, long_html),
        (1, None, long_html),
        (2, "u", long_html),
        (None, "u", long_html),
        (3, "u", "s"),
        (4, "u", "s"),
    ]
    pages_df = frame(spark, pages, PAGE_SCHEMA)
    assert (
        write_warc(
            pages_df, folder, min_revisit_bytes=2, segment_bytes=97, file_bytes=999
        ).count()
        > 20
    )
    actual = resolve_revisits(
        materialize(read_warc(spark, folder), "records"), "payload"
    )
    expected = [
        (page_id, html.encode(), 1 if page_id == 2 else None)
        for page_id, _, html in pages
    ]
    assert_same_rows(actual.select("page_id", "payload", "refers_to"), expected)
    with pytest.raises(FileExistsError):
        write_warc(pages_df, folder)


def test_segmented_records_use_separate_files_and_corruption_is_reported_per_file(
    spark, tmp_path
):
    pages_df = frame(
        spark, [(1, "u", generate_text(1, 400)), (2, "u", "short")], PAGE_SCHEMA
    ).coalesce(1)
    manifest_df = write_warc(pages_df, str(tmp_path), segment_bytes=500)
    file_by_kind = dict(as_tuples(manifest_df.select("holds", "file")))
    assert set(file_by_kind) == {"whole", "segmented"}
    for kind, name in file_by_kind.items():
        content = (tmp_path / name).read_bytes()
        assert (b"WARC-Segment-Number" in gzip.decompress(content)) == (
            kind == "segmented"
        )
        (tmp_path / name).write_bytes(content + b"junk")
    actual = as_tuples(read_warc(spark, str(tmp_path)).select("page_id", "problem"))
    assert sorted(page_id for page_id, error in actual if not error) == [1, 2]
    corrupt_files = [
        name
        for name in file_by_kind.values()
        for _, error in actual
        if name in (error or "")
    ]
    assert corrupt_files == list(file_by_kind.values())


def test_reads_third_party_archives_and_reports_errors(spark, tmp_path):
    message = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"
    message += b"3;x=y\r\nabc\r\nA\r\n0123456789\r\n0\r\nT: v\r\n\r\n"

    def make_segments(record_id, total_length=len(message)):
        continuation_fields = {"Type": "continuation", "Segment_Origin_ID": record_id}
        return [
            make_warc_record(
                message[:50], Type="response", Record_ID=record_id, Segment_Number=1
            ),
            make_warc_record(message[50:60], **continuation_fields, Segment_Number=2),
            make_warc_record(
                message[60:],
                **continuation_fields,
                Segment_Number=3,
                Segment_Total_Length=total_length,
            ),
        ]

    unsegmented = [
        make_warc_record(message[:-20], Record_ID="unframed"),
        make_warc_record(
            message, Record_ID="forged", Payload_Digest="sha1:" + "A" * 32
        ),
        make_warc_record(b"HTTP/1.0 200 OK\r\n\r\nplain", Record_ID="plain"),
    ]
    invalid_segments = [
        *make_segments("gap")[::2],
        *make_segments("endless")[:2],
        *make_segments("headless")[1:],
        *make_segments("short", 999),
    ]
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                *make_segments("good")[:0:-1],
                *invalid_segments,
                *unsegmented,
                unsegmented[0][:-9],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(make_segments("good")[0]))
    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(unsegmented[2]) + gzip.compress(unsegmented[1])[:30]
    )
    actual = as_tuples(
        read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem")
    )
    assert_same_rows(
        [row for row in actual if row[0]],
        [
            ("good", b"abc0123456789", None),
            *[("plain", b"plain", None)] * 2,
            *(
                (record_id, None, "a segment is missing")
                for record_id in ("gap", "endless", "headless")
            ),
            ("short", None, "the segments have the wrong total length"),
            ("unframed", None, "the chunked framing is broken"),
            ("forged", None, "the payload does not match its digest"),
        ],
    )
    assert len([row for row in actual if not row[0]]) == 2


@settings(deadline=None, database=None)
@given(st.binary(), st.integers(1, 40))
def test_chunked_transfer_encoding_round_trips(payload, chunk_size):
    assert (
        warc_records.extract_http_payload(
            warc_records.build_http_response(payload, chunk_size)
        )
        == payload
    )
