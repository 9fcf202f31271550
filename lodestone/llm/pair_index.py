"""Byte-pair encoding and decoding with an index from pairs to their places.

A partition's new pieces of text lie behind each other as one array of symbols. The index
maps each pair of neighbouring symbols that has a merging rule to all its places. Rules
apply in the order of their ranks: each merges its pair everywhere at once and enters the
pairs that this creates into their own lists. Work so follows the pairs that occur, not the
length of a piece, and one very long piece costs no more than many short ones.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestone.llm import hashing
from lodestone.llm.tokens import BYTE_LEVEL_PATTERN, byte_letters
from lodestone.session import ship_package

#: From here on, letters may be newer than the vocabulary library's own tables, which then cuts such texts itself.
_NEWER_LETTERS = re.compile("[\u0530-\U0010ffff]")
_GAP = -1
#: Texts are encoded in slices of about this size, and a worker remembers so many pieces; both bound its memory.
SLICE_BYTES = 1 << 22
KNOWN_PIECES = 400_000


class _Codes(dict):
    """Gives each new piece the next number."""

    def __missing__(self, piece: str) -> int:
        self[piece] = code = len(self)
        return code


class PairEncoder:
    """Encodes and decodes texts with a byte-level vocabulary file of the ``tokenizers`` library."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        first, model = config["pre_tokenizer"] or {}, config["model"]
        if (first.get("type") != "ByteLevel" or not first["use_regex"] or first["add_prefix_space"] or config["normalizer"]
                or model["type"] != "BPE" or any(t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"])):
            raise ValueError(f"{path} is not a plain byte-level vocabulary")
        self._cutter = Tokenizer.from_file(path).pre_tokenizer
        self._pattern = regex.compile(BYTE_LEVEL_PATTERN)
        self._specials = {t["content"]: t["id"] for t in config["added_tokens"]}
        self._special_pattern = re.compile("|".join(map(re.escape, sorted(self._specials, key=len, reverse=True))) or "(?!)")
        self._load_rules(model["vocab"], model["merges"])
        self._forget()

    def _load_rules(self, vocab: dict[str, int], merges: list) -> None:
        letters = [byte_letters().get(b, chr(b)) for b in range(256)]
        values = {letter: byte for byte, letter in enumerate(letters)}
        self._byte_ids = np.array([vocab[letter] for letter in letters], np.int32)
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self._rules = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        made = {new: rank for rank, (_, _, new) in enumerate(self._rules)}
        if len(made) < len(self._rules) or any(max(made.get(a, -1), made.get(b, -1)) > rank for rank, (a, b, _) in enumerate(self._rules)):
            raise ValueError("a merging rule comes before the rules that make its parts")
        self._width = max([*vocab.values(), *self._specials.values()]) + 1
        keys = np.array([a * self._width + b for a, b, _ in self._rules], np.int64)
        self._key_ranks = np.argsort(keys)
        self._keys = np.append(keys[self._key_ranks], np.iinfo(np.int64).max)
        names = {i: bytes(values[c] for c in token) for token, i in vocab.items() if all(c in values for c in token)}
        names |= {i: content.encode() for content, i in self._specials.items()}
        self._names, self._name_bounds = _flat([names.get(i, b"") for i in range(self._width)], np.uint8)

    def _forget(self) -> None:
        """Start with the special tokens as the only known pieces."""
        self._known = _Codes({content: i for i, content in enumerate(self._specials)})
        self._ids, self._bounds = _flat([np.array([i], np.int32).tobytes() for i in self._specials.values()], np.int32)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's rule, or -1."""
        keys = left.astype(np.int64) * self._width + right
        at = np.searchsorted(self._keys, keys)
        found = (self._keys[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self._key_ranks[np.minimum(at, len(self._key_ranks) - 1)], -1)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces behind each other, and the bounds of each piece's ids."""
        data, bounds = _flat([p + b"\0" for p in pieces], np.uint8)
        gaps = bounds[1:] - 1
        symbols = self._byte_ids[data]
        symbols[gaps] = _GAP
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)
        ranks = self._ranks(symbols[:-1], symbols[1:])
        first = np.argsort(ranks, kind="stable")
        limits = np.searchsorted(ranks[first], np.arange(len(self._rules) + 1))
        later: list[list[int]] = [[] for _ in self._rules]
        for rank, (a, b, new) in enumerate(self._rules):
            if limits[rank] == limits[rank + 1] and not later[rank]:
                continue
            places = first[limits[rank]:limits[rank + 1]]
            if later[rank]:
                places = np.concatenate((places, np.array(later[rank], np.int64)))
                later[rank] = []
            places = places[(symbols[places] == a) & (symbols[after[places]] == b)]
            if a == b:
                places = _apart(np.sort(places), after)
            if not len(places):
                continue
            merged = after[places]
            follows = after[merged]
            symbols[places] = new
            symbols[merged] = _GAP
            after[places] = follows
            before[follows] = places
            # A new pair begins at each merged symbol and at the symbol before it, unless that was merged as well.
            previous = before[places]
            previous = previous[(previous >= 0) & (symbols[previous] != new)]
            starts = np.concatenate((places, previous))
            new_ranks = self._ranks(symbols[starts], symbols[after[starts]])
            live = new_ranks >= 0
            for r, place in zip(new_ranks[live].tolist(), starts[live].tolist()):
                later[r].append(place)
        kept = symbols != _GAP
        return symbols[kept], np.concatenate(([0], np.cumsum(kept)[gaps]))

    def _learn(self, pieces: list[str]) -> None:
        ids, bounds = self.merge([p.encode() for p in pieces])
        self._bounds = np.concatenate((self._bounds, self._bounds[-1] + bounds[1:]))
        self._ids = np.concatenate((self._ids, ids))

    def _cut(self, text: str) -> list[str]:
        if not text.isascii() and _NEWER_LETTERS.search(text):
            return [text[a:b] for _, (a, b) in self._cutter.pre_tokenize_str(text)]
        return self._pattern.findall(text)

    def _pieces(self, text: str) -> list[str]:
        pieces, at = [], 0
        for special in self._special_pattern.finditer(text):
            pieces += self._cut(text[at:special.start()])
            pieces.append(special[0])
            at = special.end()
        return pieces + self._cut(text[at:]) if at else self._cut(text)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the bounds of each text's ids."""
        if len(self._known) > KNOWN_PIECES:
            self._forget()
        before, codes, ends = len(self._known), [], [0]
        for text in texts:
            codes += map(self._known.__getitem__, self._pieces(text))
            ends.append(len(codes))
        if len(self._known) > before:
            self._learn(list(islice(self._known, before, None)))
        ids, bounds = gather(self._ids, self._bounds, np.array(codes, np.int64))
        return ids, bounds[ends]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; bytes that are no UTF-8 become replacement characters, unknown ids nothing."""
        ids = ids[ids < self._width].astype(np.int64)
        return gather(self._names, self._name_bounds, ids)[0].tobytes().decode("utf-8", "replace")


def _apart(places: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Every other place of each chain in which pairs overlap, from its start."""
    if len(places) < 2:
        return places
    index = np.arange(len(places))
    chained = np.concatenate(([False], places[1:] == after[places[:-1]]))
    starts = np.maximum.accumulate(np.where(chained, 0, index))
    return places[(index - starts) % 2 == 0]


def _flat(parts: list[bytes], kind: type) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, parts)]) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(parts), kind), bounds


def gather(values: np.ndarray, bounds: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put the values of each code behind each other; also return where each begins, and the end."""
    sizes = np.diff(bounds)[codes]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return values[np.arange(ends[-1]) + np.repeat(bounds[codes] - ends[:-1], sizes)], ends


@cache
def pair_encoder(path: str) -> PairEncoder:
    """One encoder per worker process and file."""
    return PairEncoder(path)


def encode_texts(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, ids`` per row: the ids of the whole text as little-endian unsigned 32-bit numbers.

    Null texts are empty; empty texts have no ids; repeated rows stay; other columns are
    left out. ``tokenizer`` is a path that every executor has.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(tokenizer)
        for batch in batches:
            for first, last in hashing.text_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(first, last - first)
                ids, bounds = encoder.encode(part.column(1).to_pylist())
                data = [ids[a:b].astype("<u4").tobytes() for a, b in zip(bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(data, pa.binary())], ["key", "ids"])

    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = f"key {docs.schema[key].dataType.simpleString()}, ids binary"
    return rows.mapInArrow(encode, schema).withColumnRenamed("key", key)


def decode_texts(encoded: DataFrame, tokenizer: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``key, ids, text`` per row of ``encode_texts``. Null ids give a null text."""
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = pair_encoder(tokenizer)
        for batch in batches:
            for first, last in hashing.text_slices(batch.column(1), SLICE_BYTES):
                part = batch.slice(first, last - first)
                texts = [None if i is None else encoder.decode(np.frombuffer(i, "<u4")) for i in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["key", "ids", "text"])

    schema = f"key {encoded.schema[key].dataType.simpleString()}, ids binary, text string"
    return encoded.select(F.col(key).alias("key"), F.col(ids).alias("ids")).mapInArrow(decode, schema).withColumnsRenamed(
        {"key": key, "ids": ids})
