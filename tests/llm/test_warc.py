"""Archives written, damaged on purpose and read again."""

import gzip
from hashlib import sha1
from base64 import b32encode
from pathlib import Path

from outlay.llm import warc
from outlay.sources import read_table

DATE = "2026-01-01T00:00:00Z"


def responses(count):
    # Made-up pages; one imitates the start of a record.
    return [warc.record_of(i, f"http://a/{i}", f"page {i} WARC/1.1\r\nWARC-Type: x\r\n\r\n".encode() * 50, None, DATE) for i in range(count)]


def read(data):
    found = list(warc.salvage(memoryview(data)))
    names = [f.fields["warc-record-id"][len(warc.PAGE_URN) + 1 : -1] for f in found if not f.problem]
    return names, [(f.start, f.end) for f in found if f.problem]


def test_whole_archives_have_no_gaps():
    records = responses(5)
    everything = ["0", "1", "2", "3", "4"]
    assert read(b"".join(records)) == (everything, [])
    assert read(b"".join(map(warc.member, records))) == (everything, [])
    assert read(gzip.compress(b"".join(records)) + b"\0" * 9) == (everything, [])
    assert read(b"") == ([], [])


def test_damage_costs_only_the_records_it_touches():
    for pack in (bytes, warc.member):
        records = [pack(r) for r in responses(5)]
        whole = b"".join(records)
        starts = [sum(map(len, records[:i])) for i in range(6)]
        # The header of an uncompressed record has no checksum.
        first = starts[1] if pack is warc.member else whole.index(b"HTTP/1.1", starts[1])
        for at in range(first, starts[2] - 5, 97):
            # One flipped byte, then a stretch of lost bytes.
            flipped = bytearray(whole)
            flipped[at] ^= 0x55
            assert read(flipped) in ((["0", "2", "3", "4"], [(starts[1], starts[2])]), (["0", "1", "2", "3", "4"], []))
            names, gaps = read(whole[:at] + whole[at + 5 :])
            assert names == ["0", "2", "3", "4"] and gaps == [(starts[1], starts[2] - 5)]
        assert read(whole[:-20]) == (["0", "1", "2", "3"], [(starts[4], len(whole) - 20)])
        assert read(b"junk" + whole)[1] == [(0, 4)]


def test_every_flipped_byte_is_reported_or_harmless():
    records = [warc.member(r) for r in responses(3)]
    whole = b"".join(records)
    for at in range(len(records[0]), len(records[0]) + len(records[1])):
        changed = bytearray(whole)
        changed[at] ^= 0xFF
        names, gaps = read(changed)
        assert set(names) >= {"0", "2"} and (gaps or "1" in names)


def test_copies_refer_to_the_first_page(spark, scratch_dir):
    rows = [(5, "u", "same", 1), (3, None, "same", 1), (3, None, "same", 1), (9, "a b\nc", "same", 1), (None, "u", "same", 1),
            (4, "u", None, 1), (2, "u", "", 1), (7, "u", "é" * 100_000, 1), (7, "u", "other", 1)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, first_id int")
    warc.write_archives(pages, f"{scratch_dir}/all")
    found = warc.read_archives(spark, f"{scratch_dir}/all").collect()
    assert [r["problem"] for r in found if r["problem"]] == []
    name = lambda urn: urn and urn.removeprefix(warc.PAGE_URN)
    got = sorted((name(r["record_id"]), r["record_type"], name(r["refers_to"]) or "", r["payload_bytes"]) for r in found)
    assert got == sorted([
        ("5", "revisit", "3", 4), ("3", "response", "", 4), ("3", "response", "", 4), ("9", "revisit", "3", 4), ("none", "response", "", 4),
        ("4", "revisit", "2", 0), ("2", "response", "", 0), ("7", "response", "", 200_000), ("7", "response", "", 5),
    ])
    assert {bytes(r["payload"]).decode() for r in found if r["record_type"] == "response"} == {"same", "", "é" * 100_000, "other"}

    warc.write_archives(pages, f"{scratch_dir}/long", least=5)
    assert all(r["record_type"] == "response" for r in warc.read_archives(spark, f"{scratch_dir}/long").collect())
    warc.write_archives(pages.limit(0), f"{scratch_dir}/none")
    assert warc.read_archives(spark, f"{scratch_dir}/none").count() == 0


def test_damaged_files_are_read_around(spark, scratch_dir):
    pages = spark.createDataFrame([(i, "u", f"text {i} " * 200) for i in range(100)], "page_id bigint, url string, html string")
    warc.write_archives(pages.coalesce(1), f"{scratch_dir}/a")
    [file] = Path(scratch_dir, "a").glob("part-*")
    data = bytearray(file.read_bytes())
    at = data.index(warc.GZIP, len(data) // 2) + 50
    data[at] ^= 0x55
    Path(scratch_dir, "b").mkdir()
    Path(scratch_dir, "b", "damaged.warc.gz").write_bytes(data)
    found = warc.read_archives(spark, f"{scratch_dir}/b")
    assert found.where("problem IS NULL").count() == 99
    [gap] = found.where("problem IS NOT NULL").collect()
    assert gap["start"] <= at < gap["end"]


def test_pages_table(spark, sf):
    pages = read_table(spark, sf, "pages").collect()
    first = {}
    for r in sorted(pages, key=lambda r: r["page_id"]):
        first.setdefault(r["html"] or "", r["page_id"])
    want = []
    for r in pages:
        data, origin = (r["html"] or "").encode(), first[r["html"] or ""]
        copy = origin != r["page_id"]
        want.append((r["page_id"], len(data), b32encode(sha1(data).digest()).decode(), "revisit" if copy else "response", origin if copy else None))
    assert sorted(map(tuple, warc.archive_pages(spark, sf).collect())) == sorted(want)
