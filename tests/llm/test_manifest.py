import hashlib

import pytest

from lodestone.llm.queries import verified_documents

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, received string"


def _h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row, text) -> str:
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)])


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and each first node's siblings before and after it, level by level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = place // 16 * 16
            paths[i].append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 16])))
            at[i] = place // 16
        nodes = [_h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], paths


def _expected(rows: list[tuple]) -> list[tuple]:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        leaves = sorted(((r[0], _leaf(r, r[4]), _leaf(r, r[5])) for r in rows if r[1] == source), key=lambda x: x[:2])
        trees.append((leaves, *_tree([leaf for _, leaf, _ in leaves])))
    root, tops = _tree([subroot for _, subroot, _ in trees])
    out = []
    for (leaves, subroot, paths), top in zip(trees, tops):
        for (doc, leaf, received), path in zip(leaves, paths):
            node = received
            for before, after in path + top:
                node = _h(before, node, after)
            out.append((doc, leaf, subroot, root, _h(*[b + a for b, a in path + top]), node, node == root))
    return sorted(out)


@pytest.mark.parametrize("sizes", [[1], [16], [17], [1, 2, 16, 300, 5000], [1] * 20])
def test_proofs_match_a_plain_tree(spark, sizes):
    """Sources of many sizes; every fifth invented text is received in another case."""
    rows, names = [], [None, "é", "web", "Zoo", "", *map(str, range(20))]
    for source, size in zip(names, sizes):
        for _ in range(size):
            doc = len(rows) * 7 % 100003
            text = None if doc % 11 == 0 else f"Text {doc} é"
            rows.append((doc, source, "en" if doc % 3 else None, doc, text, text.lower() if text and doc % 5 == 0 else text))
    got = verified_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == _expected(rows)


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", None, None, "x", "x")] * 3 + [(1, "a", "en", None, "y", "Y"), (2, None, None, None, None, None)]
    assert sorted(tuple(r) for r in verified_documents(spark.createDataFrame(rows, SCHEMA)).collect()) == _expected(rows)


def test_no_rows(spark):
    assert verified_documents(spark.createDataFrame([], SCHEMA)).count() == 0
