"""Source mixtures against their targets."""

import pytest

from lodestone.llm import mixing


def test_small_and_large_sources_come_near_their_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SHARD_WORDS", 1000)
    monkeypatch.setattr(mixing, "GROUP_SHARDS", 4)
    sizes = {"a": [20, 40], "b": [900, 0, 5000] * 9, "c": [60], None: [333] * 30, "d": [0]}
    rows = [(s, "w " * n) for s, group in sizes.items() for n in group]
    rows = [(i, s, t, 0) for i, (s, t) in enumerate(rows)] + [(900, "b", None, 0), (901, "b", "same text", 0), (901, "b", "same text", 0)]
    table = spark.createDataFrame(rows, "doc_id bigint, source string, text string, taken int")
    weights = lambda sources: [dict(zip(["a", "b", "c", "d", None], [0.01, 3, 3, 1, 2]))[s] for s in sources]
    found = mixing.mix_sources(table, weights).collect()
    assert len(found) == len(rows) and sorted(found) == sorted(mixing.mix_sources(table.repartition(5), weights).collect())
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    for source in sizes:
        own = [r for r in found if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.02, abs=1)
    assert mixing.mix_sources(table.limit(0), weights).count() == 0
