"""Packing documents of like lengths: no padding, and sequences without gaps."""

from collections import defaultdict

import numpy as np
import pytest

from lodestone.llm import packing


@pytest.mark.parametrize("length", [1, 700, 1025, 1500, 2047, 2048, 5000])
def test_documents_of_one_length_leave_no_gaps(length):
    packer = packing._Packer(2048, 7 << 32)
    for doc in range(20_000):
        packer.add(doc, np.full(length, doc, np.uint32))
    packer.close()
    sequences, documents = defaultdict(list), defaultdict(list)
    for doc, start, size, ids, total, sequence, offset in packer.rows:
        assert len(ids) == 4 * size and total == length
        sequences[sequence].append((offset, size))
        documents[doc].append((start, size))
    for pieces in (*sequences.values(), *documents.values()):
        at = 0
        for begin, size in sorted(pieces):
            assert begin == at
            at += size
    sizes = [sum(size for _, size in pieces) for pieces in sequences.values()]
    short = [n for n in sizes if n != 2048]
    assert sum(sizes) == 20_000 * length and len(documents) == 20_000
    assert len(short) <= 11 and all(n & (n - 1) == 0 for n in short)
