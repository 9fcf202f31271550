import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from lodestone.llm.pair_index import decode_texts, encode_texts, pair_encoder
from lodestone.llm.tokens import tokenizer_path


@pytest.fixture(scope="module")
def path() -> str:
    return tokenizer_path("byte_bpe_50k.json")


def _texts(rng: random.Random) -> list[str]:
    """Invented strings of letters, marks, white space, rare characters and the special token."""
    pools = ["ab' \n\tz1é", "aA", "".join(map(chr, range(1, 0x600))), "中文ひらがな 한국어", "🎉👍🏽 ‍ \x85"]
    anything = [chr(c) for c in range(1, 0x110000, 97) if not 0xD800 <= c < 0xE000]
    texts = ["".join(rng.choices(rng.choice([*pools, anything]), k=rng.choice([1, 3, 20, 200]))) for _ in range(3000)]
    texts = [t + "<|endoftext|>" * (i % 5 == 0) + " the end" * (i % 3) for i, t in enumerate(texts)]
    return texts + ["", "a" * 5001, "ha" * 3000, "<|endoftext|>", "<|endoftext|><|endof", "don't they'll 's 'S"]


def test_ids_and_texts_match_the_tokenizers_library(path):
    texts, encoder = _texts(random.Random(3)), pair_encoder(path)
    library = Tokenizer.from_file(path)
    for part in (texts[:10], texts):  # the second time, some pieces are known
        ids, bounds = encoder.encode(part)
        for i, expected in enumerate(library.encode_batch(part, add_special_tokens=False)):
            own = ids[bounds[i]:bounds[i + 1]]
            assert own.tolist() == expected.ids
            assert encoder.decode(own.astype(np.uint32)) == library.decode(expected.ids, skip_special_tokens=False)


def test_ids_that_make_no_valid_text_decode_as_in_the_library(path):
    library, encoder = Tokenizer.from_file(path), pair_encoder(path)
    for ids in np.random.default_rng(1).integers(0, 50257, (2000, 5)):
        assert encoder.decode(ids.astype(np.uint32)) == library.decode(ids.tolist(), skip_special_tokens=False)


def test_documents_round_trip(spark, path):
    rows = [(1, "one two"), (1, "one two"), (2, None), (3, ""), (4, "word " * 200_000), (None, "x")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, ids int, `key` int")
    got = decode_texts(encode_texts(docs, path), path).collect()
    assert sorted((str(r.doc_id), r.text) for r in got) == sorted((str(d), t or "") for d, t in rows)
    assert encode_texts(docs.limit(0), path).count() == 0


def test_other_kinds_of_vocabulary_are_refused():
    with pytest.raises(ValueError, match="byte-level"):
        pair_encoder(tokenizer_path("word_bpe_49k.json"))
