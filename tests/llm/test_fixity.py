"""Tests for WARC I/O and fixity audits. All records and corruptions are synthetic."""

import gzip
import random
from datetime import datetime
from itertools import accumulate

import pytest

from nightfare.llm import fixity
from nightfare.llm.fixity import (
    TreeShape,
    audit,
    audit_folders,
    build_merkle_forest,
    find_mismatched_ranges,
)
from nightfare.llm.warc import (
    read_archives,
    split_records,
    stream_records,
    write_archives,
)
from tests.support import assert_same_rows, make_df, rows

SHAPE = TreeShape(range_bytes=256, fanout=2, root_level=3)


def record(record_id):
    header = (
        f"WARC/1.0\r\nWARC-Record-ID: <{record_id:02}>\r\nContent-Length: 42\r\n\r\n"
    )
    return f"{header}{record_id:042}\r\n\r\n".encode()


RECORDS = [record(record_id) for record_id in range(30)]
PLAIN, SIZE = b"".join(RECORDS), len(RECORDS[0])
MEMBERS = [gzip.compress(content, mtime=0) for content in RECORDS]


def flipped(content, offset):
    return content[:offset] + bytes([content[offset] ^ 1]) + content[offset + 1 :]


def make_archives(spark, files):
    df = make_df(spark, "archive string, content binary", files)
    return df.selectExpr("*", "0 AS offset", "0 AS digest")


def build_forest(spark, files):
    return build_merkle_forest(split_records(make_archives(spark, files)), SHAPE)


@pytest.mark.parametrize("compressed", [False, True], ids=["plain", "gzip"])
def test_pages_round_trip_through_warc(spark, tmp_path, compressed):
    bodies = [
        None,
        "",
        "é\r\n\r\n" + record(1).decode(),
        "x" * 3_000_000,
        "twice",
        "twice",
    ]
    pages = [(None, "http://a.test/\r\nForged: 1", body) for body in bodies] + [
        (7, None, "a")
    ]
    pages += [
        (8, "http://a.test/" + random.Random(1).randbytes(35_000).hex(), "long header")
    ]
    df = make_df(spark, "page_id bigint, url string, html string", pages).coalesce(1)
    write_archives(df, str(tmp_path / "warc"), datetime(2024, 7, 1), 4, compressed)

    actual = rows(split_records(read_archives(spark, str(tmp_path / "warc"))))
    assert len({archive for archive, *_ in actual}) == 2
    actual = [
        (uri, gzip.decompress(content) if compressed else content)
        for *_, uri, content in actual
    ]
    assert_same_rows(
        [
            (uri, content.split(b"\r\n\r\n", 1)[1][:-4].decode())
            for uri, content in actual
        ],
        [((url or "").replace("\r\n", "  "), body or "") for _, url, body in pages],
    )


@pytest.mark.parametrize("parts", [RECORDS[:3], MEMBERS[:3]], ids=["plain", "gzip"])
def test_split_preserves_all_bytes_and_records_adjacent_to_corruption(spark, parts):
    original = b"".join(parts)
    files = {
        str(offset): flipped(original, len(parts[0]) + offset)
        for offset in range(len(parts[1]))
    }
    records_df = split_records(make_archives(spark, files.items()))
    records = sorted(rows(records_df, "archive", "offset", "record"))
    for name, content in files.items():
        chunks = [chunk for archive, _, chunk in records if archive == name]
        assert b"".join(chunks) == content and (chunks[0], chunks[-1]) == (
            parts[0],
            parts[2],
        )


def test_streaming_read_matches_whole_file_read(spark, tmp_path):
    files = {
        "plain 100%.warc": PLAIN,
        "packed é.warc.gz": flipped(b"".join(MEMBERS), 200),
        "overlong.warc": PLAIN.replace(b": 42", b": 99999999", 1),
        "empty.warc": b"",
        **{f"junk-{size}.warc": b"?" * size + PLAIN for size in range(16_376, 16_388)},
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    streamed = rows(stream_records(spark, str(tmp_path)))
    assert_same_rows(streamed, rows(split_records(read_archives(spark, str(tmp_path)))))
    for name, content in files.items():
        chunks = [chunk for archive, *_, chunk in streamed if archive == name]
        assert b"".join(chunks) == content
        assert chunks[1:] == RECORDS or not name.startswith("junk")


def test_long_zero_filled_region_is_split_into_bounded_rows(spark):
    content = RECORDS[0] + bytes(20_000_000) + RECORDS[1]
    chunks = [
        chunk
        for *_, chunk in rows(split_records(make_archives(spark, [("a", content)])))
    ]
    assert b"".join(chunks) == content and (chunks[0], chunks[-1]) == tuple(RECORDS[:2])
    assert max(map(len, chunks)) < 9_000_000


def test_streams_file_larger_than_two_gigabytes(spark, tmp_path):
    header = f"WARC/1.0\r\nContent-Length: {2**22}\r\n\r\n".encode()
    # Write a sparse file so that the content blocks use no disk space.
    with open(tmp_path / "large.warc", "wb") as file:
        for _ in range(520):
            last_offset = file.tell()
            file.seek(last_offset + file.write(header) + 2**22)
            file.write(b"\r\n\r\n")
    stats_df = stream_records(spark, str(tmp_path)).selectExpr(
        "count(*)", "max(offset)"
    )
    assert rows(stats_df) == [(520, last_offset)] and last_offset > 2**31


def test_audit_locates_every_corruption_type(spark):
    gzipped = b"".join(MEMBERS)
    third_offset = len(MEMBERS[0] + MEMBERS[1])
    replicas = {
        "same": PLAIN,
        "flipped": flipped(PLAIN, 7 * SIZE + 70),
        "renamed": PLAIN.replace(b"<05>", b"<xx>"),
        "cut": PLAIN[: 28 * SIZE + 70],
        "shifted": b"".join(RECORDS[:28] + RECORDS[29:]),
        "longer": PLAIN + b"junk",
    }
    shared_files = [(None, RECORDS[0]), ("empty", b""), ("null", None)]
    original = [(name, PLAIN) for name in (*replicas, "same")] + [("lost", RECORDS[0])]
    original += [("packed", gzipped), *shared_files]
    replica = [*replicas.items(), ("new", RECORDS[1])]
    replica += [("packed", flipped(gzipped, third_offset + 4)), *shared_files]

    report_df = audit(build_forest(spark, original), build_forest(spark, replica))
    assert_same_rows(
        rows(report_df, "archive", "status", "record_id", "offset", "replica_offset"),
        [
            ("", "intact", None, None, None),
            ("same", "intact", None, None, None),
            ("flipped", "altered", "<07>", 7 * SIZE, 7 * SIZE),
            ("renamed", "missing", "<05>", 5 * SIZE, None),
            ("renamed", "unexpected", "<xx>", None, 5 * SIZE),
            ("cut", "altered", "<28>", 28 * SIZE, 28 * SIZE),
            ("cut", "missing", "<29>", 29 * SIZE, None),
            ("shifted", "missing", "<28>", 28 * SIZE, None),
            ("shifted", "moved", "<29>", 29 * SIZE, 28 * SIZE),
            ("longer", "unexpected", None, None, 30 * SIZE),
            ("lost", "missing", "<00>", 0, None),
            ("new", "unexpected", "<01>", None, 0),
            ("packed", "altered", "<02>", third_offset, third_offset),
        ],
    )


def reference_damage_report(original, replica):
    """Diff two (id, content) lists into (status, offset, replica offset, length, record count) rows."""

    def index_by_id(records):
        offsets = accumulate((len(content) for _, content in records), initial=0)
        return {
            record_id: (offset, content)
            for (record_id, content), offset in zip(records, offsets)
        }

    original_by_id = index_by_id(original)
    replica_by_id = index_by_id(replica)
    diffs = [
        ("unexpected", None, replica_by_id[k][0], None, 1)
        for k in replica_by_id.keys() - original_by_id
    ]
    for record_id, (offset, content) in original_by_id.items():
        replica_offset, replica_content = replica_by_id.get(record_id, (None, None))
        status = (
            "missing"
            if replica_content is None
            else "altered" if replica_content != content else "moved"
        )
        row = (status, offset, replica_offset, len(content), 1)
        if diffs and status == diffs[-1][0] == "moved":
            _, start, replica_start, length, count = diffs[-1]
            if (start + length, replica_start + length) == (offset, replica_offset):
                row = (*diffs.pop()[:3], length + len(content), count + 1)
        if (replica_offset, replica_content) != (offset, content):
            diffs.append(row)
    return diffs


def test_audit_matches_reference_for_random_corruption_in_nested_folders(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(fixity, "_FOLD_BYTES", 1000)
    rng = random.Random(6)
    original = list(enumerate(RECORDS))
    replicas = {"early loss.warc": original[:1] + original[2:]}
    for day in range(12):
        replica = replicas[f"day={day}/é 1%/a.warc"] = list(original)
        for new_id in range(30, 30 + rng.randrange(1, 6)):
            src = rng.randrange(len(replica))
            dst = rng.randrange(len(replica))
            record_id, content = replica.pop(src)
            mutations = [
                (src, record_id, flipped(content, 60 + new_id % 9)),
                (dst, record_id, content),
            ]
            mutations += [(dst, new_id, record(new_id))]
            for position, *entry in rng.sample(mutations, rng.randrange(2)):
                replica.insert(position, tuple(entry))
    for name, replica in replicas.items():
        for site, records in (("here", original), ("there", replica)):
            (tmp_path / site / name).parent.mkdir(parents=True, exist_ok=True)
            (tmp_path / site / name).write_bytes(
                b"".join(content for _, content in records)
            )

    report_df = audit_folders(spark, f"{tmp_path}/here", f"{tmp_path}/there/", SHAPE)
    actual = rows(
        report_df,
        "archive",
        "status",
        "offset",
        "replica_offset",
        "length",
        "n_affected",
    )
    expected = {
        name: reference_damage_report(original, replica)
        for name, replica in replicas.items()
    }
    assert_same_rows(
        actual, [(name, *row) for name, diffs in expected.items() for row in diffs]
    )
    assert [row[::4] for row in expected["early loss.warc"]] == [
        ("missing", 1),
        ("moved", 28),
    ]


def test_skips_subtrees_with_matching_digests(spark):
    original = build_forest(spark, [("a", PLAIN), ("b", PLAIN)])
    replica = build_forest(spark, [("a", flipped(PLAIN, 70)), ("b", PLAIN)])
    assert rows(find_mismatched_ranges(original, replica)) == [("a", 0)]

    # With every range digest overwritten, the only new mismatch is the corrupted range's sibling.
    tampered_df = replica.nodes.selectExpr(
        "* EXCEPT (digest)", "if(level = 0, X'00', digest) AS digest"
    )
    tampered_forest = type(replica)(replica.leaves, tampered_df, SHAPE)
    assert sorted(rows(find_mismatched_ranges(original, tampered_forest))) == [
        ("a", 0),
        ("a", 1),
    ]


def test_empty_replicas_produce_empty_report(spark, tmp_path):
    assert rows(stream_records(spark, str(tmp_path))) == []
    empty_forest = build_forest(spark, [])
    assert rows(audit(empty_forest, empty_forest)) == []
