"""Archives with damage, and archives within archives. All contents are made up for these tests."""

import gzip
import io
import os

import pytest

from lodestone.llm import warc


def record(name: str, payload: bytes) -> bytes:
    return warc._record(name, None, payload, len(payload), "00" * 20, None)


def read_in_ranges(data: bytes, size: int) -> list[bytes]:
    stream = io.BytesIO(data)
    return [r for at in range(0, len(data), size) for r in warc._members(stream, at, at + size, len(data))]


@pytest.fixture(scope="module")
def records() -> list[bytes]:
    inner = b"".join(gzip.compress(record(f"urn:inner:{i}", os.urandom(900))) for i in range(200))
    return [record(f"urn:outer:{i}", p) for i, p in enumerate([b"", os.urandom(3000), inner, b"text " * 500, inner[:5000], os.urandom(90)])]


@pytest.mark.parametrize("size", [1, 97, 1000, 30_000, 1 << 20])
def test_nested_archives_give_no_records(records, size):
    data = b"".join(gzip.compress(r, 0) for r in records)  # stored as they are
    assert data.count(b"\x1f\x8b\x08") > 100
    size = max(size, len(data) // 300)
    assert read_in_ranges(data, size) == records


@pytest.mark.parametrize("size", [500, 4000, 1 << 20])
def test_damage_is_never_skipped(records, size):
    members = [gzip.compress(r) for r in records]
    whole, at = b"".join(members), 0
    for member in members:
        place = at + len(member) // 2
        with pytest.raises(ValueError, match="byte"):
            read_in_ranges(whole[:place] + bytes([whole[place] ^ 255]) + whole[place + 1:], size)
        at += len(member)
    with pytest.raises(ValueError, match="ends within"):
        read_in_ranges(whole[:-5], size)
