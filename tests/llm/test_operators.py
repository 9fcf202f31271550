"""The operators on small rows, against plain Python. All texts are made up for these tests."""

import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestone.llm import (components, cross_entropy, jaccard, mixing, near_vectors, packing, quality, range_coder, secrets,
                           token_files, tokens, url_rules, warc)
from lodestone.session import new_run_dir

TEXTS = [None, "", "  ", "one", " a  b\n\nc ", "It's THE école <|endoftext|> 12", "x  y", "日本語 テキスト", "word " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, ids string").coalesce(2)


def expected_ids(file):
    tokenizer = Tokenizer.from_file(tokens.tokenizer_path(file))
    return {i: np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [1], "<u4") for i, t in enumerate(TEXTS)}


@pytest.mark.parametrize("count", [0, 1, 127, 129, 5000])
def test_range_coder_round_trip(count):
    ids = np.random.default_rng(count).zipf(1.5, count) % 49408
    assert (range_coder.decode(range_coder.encode(ids, 49408), count, 49408) == ids).all()


def test_token_files_round_trip(spark, docs):
    folder = new_run_dir(spark, "ids")
    sizes = token_files.write_token_files(docs, folder, tokens.tokenizer_path("word_bpe_49k.json"))
    found, at = {r.doc_id: r for r in token_files.read_token_files(spark, folder, sizes).collect()}, 0
    for doc, ids in expected_ids("word_bpe_49k.json").items():
        assert (found[doc].start, bytes(found[doc].ids)) == (at, ids.tobytes())
        at += len(ids)


def test_packing_keeps_every_id_once(docs):
    rows = packing.pack_documents(docs, tokens.tokenizer_path("byte_bpe_50k.json")).collect()
    for doc, ids in expected_ids("byte_bpe_50k.json").items():
        pieces = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.start)
        assert zlib.crc32(b"".join(bytes(p.ids) for p in pieces)) == zlib.crc32(ids.tobytes())
    assert packing.closest_fill({5: 3, 4: 1}, 14) == {5: 2, 4: 1}


def test_archives_split_anywhere(spark):
    rows = [(i, f"http://h/{i}", t) for i, t in enumerate([None, b"", b"a" * 2000, b"a" * 2000, os.urandom(5000)])]
    pages = warc.with_revisits(spark.createDataFrame(rows, "id int, target_uri string, payload binary"), "id")
    name = lambda c: F.concat(F.lit("urn:x:"), c)
    folder = new_run_dir(spark, "warc")
    assert warc.write_archives(pages.withColumns({"record_id": name("id"), "refers_to": name("refers_to")}), folder) == 5
    found = {r.record_id: r for r in warc.read_archives(spark, folder, split_bytes=700).collect()}
    assert len(found) == 5 and found["urn:x:2"].refers_to == "urn:x:3" and found["urn:x:2"].payload_bytes == 2000
    assert bytes(found["urn:x:4"].payload) == rows[4][2]


def test_near_copies(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [" ".join(base), " ".join(base + ["end"]).upper(), "short text", "short  text", None, "", " ".join(base[::-1])]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert dict(jaccard.similar_documents(table).select("doc_id", "component_id").collect()) == {
        0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 5, 6: 6}
    assert jaccard.similar_documents(table.limit(0)).count() == 0


def test_edited_copies_against_all_pairs(spark, monkeypatch):
    """A large group whose members are edited more or less, so that some link only through others and some not at all."""
    monkeypatch.setattr(jaccard, "LIST_PIVOTS", 16)
    random = np.random.default_rng(5)
    texts = []
    for edits in random.integers(0, 6, 150):
        text = [f"w{i}" for i in range(80)]
        for at in random.integers(0, 80, edits):
            text[at] = f"x{random.integers(3)}"
        texts.append(text)
    sets = [{tuple(t[i:i + 3]) for i in range(len(t) - 2)} for t in texts]
    component = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = [low if c == high else c for c in component]
    assert 10 < len(set(component)) < 140
    table = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = jaccard.similar_documents(table, shingle=3, percent=90)
    assert dict(found.select("doc_id", "component_id").collect()) == dict(enumerate(component))


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)]
    found = dict(components.connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert {found[i] for i in range(41)} == {0} and {found[i] for i in range(100, 150)} == {100}


def test_vectors_link_by_label(spark):
    v = np.random.default_rng(3).normal(size=(40, 16))
    rows = [(i, x.tolist(), 1) for i, x in enumerate(v)] + [(50, (v[3] * 2).tolist(), 1), (51, v[3].tolist(), 2), (52, None, 1),
                                                             (53, [0.0] * 16, 1), (54, [float("nan")] * 16, 1), (55, v[3].tolist(), None)]
    found = {r.vec_id: r for r in near_vectors.similar_vectors(
        spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()}
    assert (found[50].component_id, found[50].n_links, found[3].n_links) == (3, 1, 1)
    assert all(found[i].n_links == 0 for i in range(51, 56))


def test_vectors_of_every_length_link(spark):
    random = np.random.default_rng(4)
    rows = [(100 * size + i, x.tolist(), 1) for size, n in ((16, 30), (8, 20)) for i, x in enumerate(random.normal(size=(n, size)))]
    rows += [(i + 50, (np.array(x) * 1.5 + 0.001).tolist(), 1) for i, x, _ in rows]
    found = near_vectors.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    assert len(found) == 100 and all(r.n_links > 0 and r.component_id // 100 == r.vec_id // 100 for r in found)


@pytest.mark.parametrize("entry_cost", [1, near_vectors.ENTRY_COST])
def test_recall_of_vectors_with_a_common_direction(spark, monkeypatch, entry_cost):
    """Against all pairs. Cheap entries make the plan choose long chunks and many tables."""
    monkeypatch.setattr(near_vectors, "ENTRY_COST", entry_cost)
    random = np.random.default_rng(6)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(unit(random.normal(size=(1500, 64))) + 1.2 * unit(random.normal(size=(1, 64))))
    v = np.concatenate([base, unit(base + 0.36 * unit(random.normal(size=base.shape)))])
    expected = int((v @ v.T >= 0.93).sum()) - len(v)
    assert expected > 1000
    table = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(v)], "vec_id bigint, embedding array<double>, label int")
    assert sum(r.n_links for r in near_vectors.similar_vectors(table).collect()) >= 0.95 * expected


def test_url_rules(spark):
    pages = spark.createDataFrame([(1, "http://A.Example.com/en/x?q"), (2, "http://www.example.com/en/"), (3, None), (4, "x")], "id int, url string")
    rules = spark.createDataFrame([("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow")], "host string, path string, verdict string")
    assert {r.id: (r.host, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()} == {
        1: ("a.example.com", "block"), 2: ("www.example.com", "allow"), 3: ("", "allow"), 4: ("", "allow")}


def test_apportionment_and_targets():
    assert mixing.apportion([53, 24, 23], 7).tolist() == [3, 2, 2]
    assert mixing.apportion([1, 1], 9, [2, 3]).tolist() == [2, 3]
    assert mixing.targets([10, 90], [3, 1]) == [20.0, 130.0]


def test_quality_counts_and_secrets_in_one_ledger(spark):
    text = "a b c d e f g h " * 3 + "password=abcdef1"  # not a real credential
    table = spark.createDataFrame([(1, text), (2, None), (3, text)], "doc_id bigint, text string")
    judged = {r.row.doc_id: r.quality for r in quality.judge_quality(table, table.select("doc_id").limit(0)).collect()}
    assert (judged[1].n_words, judged[1].n_repeat_words, judged[2].kept) == (25, 24, False)
    ledger = new_run_dir(spark, "ledger")
    first, second = (secrets.scan(table, ledger).orderBy("doc_id").collect() for _ in range(2))
    assert first == second and [len(r.found) for r in first] == [1, 0, 1]
    assert spark.read.parquet(ledger).count() == 2 * len(secrets.RULES)


@pytest.mark.parametrize("head, tail", [
    ("", "\n-----END RSA PRIVATE KEY-----"), ("", ""), ("Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n", "")])
def test_private_keys_are_redacted_whole(spark, head, tail):
    # Not a real key: the lines are made up for this test.
    body = "\n".join(["MIIEmadeUp+/" * 5 + "AAAA"] * 20 + ["c2hvcnQ="])
    text = f"before\n-----BEGIN RSA PRIVATE KEY-----\n{head}{body}{tail}\n\nafter the key"
    table = spark.createDataFrame([(1, text), (2, "-----BEGIN PRIVATE KEY----- starts a key")], "doc_id bigint, text string")
    found = table.join(secrets.scan(table, new_run_dir(spark, "ledger")), "doc_id")
    assert dict(found.select("doc_id", secrets.redacted(F.col("text"), F.col("found"))).collect()) == {
        1: "before\n[private_key]\n\nafter the key", 2: "[private_key] starts a key"}


def test_language_scores_prefer_trusted_language(spark):
    # Each text ends differently: copies of a text don't count towards its own score.
    rows = [(i, ("the cat sat on the mat " if i % 2 else "buy cheap pills now ") * 5 + f"end{i}") for i in range(20)] + [(99, None)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    trusted = spark.createDataFrame([(i,) for i in range(1, 10, 2)], "doc_id bigint")
    score = {r.doc_id: r.difference for r in cross_entropy.score_documents(table, trusted).collect()}
    assert max(score[i] for i in range(11, 20, 2)) < min(score[i] for i in range(0, 20, 2)) and score[99] is None


def test_language_scores_from_exact_counts(spark, monkeypatch):
    """Every word and pair counts for itself, however many others there are and however blocks and ranges fall."""
    monkeypatch.setattr(cross_entropy, "RANGE_WORDS", 1000)
    random = np.random.default_rng(8)
    texts = [" ".join(f"w{n}" for n in random.zipf(1.3, 300) % 100_000) for _ in range(120)] + ["w1", "", None]
    texts[7] = texts[8] = texts[9]
    seen, good = Counter(), Counter()
    grams = lambda text: Counter(text.split() + list(zip(text.split(), text.split()[1:])))
    size = lambda counts: sum(n for g, n in counts.items() if isinstance(g, str))
    for i, text in enumerate(texts):
        for counts in (seen, good) if i % 3 == 0 else (seen,):
            counts.update(grams(text or ""))
    vocabulary = sum(isinstance(g, str) for g in seen)

    def losses(text):
        """Of both models without the text and its copies, their counts scaled to the size of the smaller one."""
        same, out = [i for i, t in enumerate(texts) if t == text], []
        left = [Counter(counts) for counts in (good, seen)]
        for i in same:
            for counts in left[i % 3 != 0:]:
                counts.subtract(grams(text))
        words = size(left[0])
        for counts in left:
            scale, loss = words / size(counts), 0
            for before, word in zip([None, *text.split()], text.split()):
                chance = (counts[word] * scale + 1) / (words + vocabulary)
                loss -= math.log((counts[before, word] * scale + 5 * chance) / (counts[before] * scale + 5) if before else chance)
            out.append(loss / len(text.split()))
        return out

    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(3)
    assert cross_entropy.score_documents(table.where("doc_id > 120"), table).count() == 2
    rows = {r.doc_id: r for r in cross_entropy.score_documents(table, table.where("doc_id % 3 = 0")).collect()}
    assert len(rows) == len(texts) and rows[121].difference is None and rows[122].n_words == 0
    for i, text in enumerate(texts[:121]):
        assert [rows[i].target_loss, rows[i].background_loss] == pytest.approx(losses(text))


def test_language_scores_do_not_reward_being_counted(spark):
    """Equally good documents score alike whether or not they are trusted, and nonsense is unlikely."""
    random = np.random.default_rng(9)
    text = lambda words: " ".join(f"{words}{n}" for n in random.zipf(1.4, 150) % 3000)
    rows = [(i, text("a" if i < 300 else "b")) for i in range(600)] + [(600, " ".join(f"zq{n}" for n in range(150)))]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r.doc_id: r for r in cross_entropy.score_documents(table, table.where("doc_id < 150")).collect()}
    mean = lambda ids: np.mean([found[i].difference for i in ids])
    inside, outside, others = mean(range(150)), mean(range(150, 300)), mean(range(300, 600))
    assert abs(inside - outside) < 0.05 < others - outside - 1
    assert found[600].background_loss > max(found[i].background_loss for i in range(600))
    nothing = cross_entropy.score_documents(table, table.limit(0)).agg({"difference": "max"}).first()[0]
    assert nothing == pytest.approx(0)


def test_quality_verdicts_do_not_follow_the_number_of_labels(spark):
    random = np.random.default_rng(10)
    text = lambda words: " ".join(f"{words}{n}" for n in random.zipf(1.4, 150) % 3000)
    rows = [(i, text("b" if i % 10 == 0 else "a")) for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    for labels in (30, 1000):
        trusted = table.where(f"doc_id % 10 > 0 AND doc_id < {labels}")
        judged = quality.judge_quality(table, trusted).select("row.doc_id", "quality.*").where("NOT base_failed")
        good, bad = (judged.where(f"doc_id % 10 {sign} 0").agg(F.avg(F.col("kept").cast("int"))).first()[0] for sign in (">", "="))
        assert good > 0.97 and bad < 0.03
    assert quality.judge_quality(table, table.limit(0)).where("quality.score <> 0").count() == 0
