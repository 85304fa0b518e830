"""ARC files of both versions converted to WARC and read back."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from tickwise.llm import archives

#: Made-up captures: capture number and payload, some repeated, one not valid UTF-8.
LONG = b"<p>same page</p>" * 10
CAPTURES = [(5, LONG), (3, LONG), (9, LONG), (4, b""), (6, b""), (7, b"short"), (8, b"short"), (10, b"\xff\xfe bytes\r\n\r\nWARC/1.1\r\n" * 9)]


def arc_file(version: int, captures: list[tuple[int, bytes]]) -> bytes:
    about = f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n".encode()
    out = b"filedesc://t.arc 0.0.0.0 20100101000000 text/plain %d\n%s\n" % (len(about), about)
    for number, payload in captures:
        block = b"HTTP/1.1 200 OK\r\nX-Capture-Number: %d\r\n\r\n%s" % (number, payload)
        extra = b" 200 sum - 0 f" if version == 2 else b""
        out += b"http://a.org/a b%d 1.2.3.4 20090807060504 text/html%s %d\n%s\n" % (number, extra, len(block), block)
    return out


def test_conversion_round_trip(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    (tmp_path / "arc/one.arc").write_bytes(arc_file(1, CAPTURES[:4]))
    (tmp_path / "arc/two.arc.gz").write_bytes(gzip.compress(arc_file(2, CAPTURES[4:])))
    (tmp_path / "arc/none.arc").write_bytes(arc_file(2, []))
    archives.convert_archives(spark, str(tmp_path / "arc"), str(tmp_path / "warc"))
    rows = {row["capture"]: row for row in archives.warc_captures(spark, str(tmp_path / "warc")).collect()}
    assert sorted(rows) == sorted(number for number, _ in CAPTURES)
    for number, payload in CAPTURES:
        row, again = rows[number], number in (5, 9)
        assert row["payload_bytes"] == len(payload)
        assert row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert (row["record_type"], row["refers_to"]) == (("revisit", 3) if again else ("response", None))
        assert (row["url"], row["date"]) == (f"http://a.org/a b{number}", "2009-08-07T06:05:04Z")


def test_payloads_survive_byte_for_byte():
    for version in (1, 2):
        assert [r.split[1] for r in archives.read_arc(arc_file(version, CAPTURES))] == [payload for _, payload in CAPTURES]


@pytest.mark.parametrize("broken", [b"filedesc://t 0 0 t 4\n9 0\n", b"nonsense\n", arc_file(1, CAPTURES[:1])[:-60]])
def test_broken_archives_are_refused(broken):
    with pytest.raises(ValueError):
        list(archives.read_arc(broken))


def test_short_dates_are_filled_up():
    assert archives.warc_date("1999") == "1999-01-01T00:00:00Z"
