"""Token ids of whole texts, with each distinct word tokenised once per worker.

A tokenizer spends most of its time on words it has seen before. Where its rules
never join characters across the start of a white-space run, texts are cut there,
each distinct piece is looked up or tokenised once, and the ids are put together
with array operations. Every other case is given to the tokenizer as a whole text.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from lodestone.llm import hashing

#: The pieces into which byte-level vocabularies cut texts before merging.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Pieces remembered per worker; beyond this the memory starts afresh.
CACHE_PIECES = 1_000_000
SLICE_BYTES = 1 << 24


def byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write printable bytes as themselves and the others as letters from U+0100."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in plain]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class TextEncoder:
    """Encodes Arrow arrays of texts with a ``tokenizers`` file, without adding special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self._specials = [t["content"] for t in config["added_tokens"]]
        self._pattern, self._lower = self._cutting_rule(config)
        self._letters = byte_letters()
        self._model = self._tokenizer.model
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._known: dict[str, bytes] = {}

    @staticmethod
    def _cutting_rule(config: dict) -> tuple[regex.Pattern | None, bool]:
        """The pattern of the pieces within a word and whether they are lower-cased; no pattern if unknown."""
        first, normal = config["pre_tokenizer"] or {}, config["normalizer"] or {}
        if first.get("type") == "ByteLevel" and first["use_regex"] and not first["add_prefix_space"] and not normal:
            return regex.compile(BYTE_LEVEL_PATTERN), False
        steps = first.get("pretokenizers", [])
        if ([s["type"] for s in steps] == ["Split", "ByteLevel"] and steps[0]["invert"]
                and steps[0]["behavior"] == "Removed" and not steps[1]["use_regex"] and not steps[1]["add_prefix_space"]
                and [n["type"] for n in normal.get("normalizers", [])] == ["NFC", "Replace", "Lowercase"]):
            return regex.compile(steps[0]["pattern"]["Regex"]), True
        return None, False

    def _whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, np.uint32).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece with the white space before it.

        Letters beyond Latin and special tokens are left to the tokenizer's own
        normalisation.
        """
        if piece[0] == " " and piece.isascii() and piece[1:].isalpha():
            part = piece[1:] if self._lower else "\u0120" + piece[1:]
            return array("I", [t.id for t in self._model.tokenize(part)]).tobytes()
        if max(piece) >= "\u0130" or any(s in piece for s in self._specials):
            return self._whole(piece)
        ids = array("I")
        for part in self._pattern.findall(piece.lower() if self._lower else piece):
            part = part.encode().decode("latin-1").translate(self._letters)
            ids.extend([t.id for t in self._model.tokenize(part)])
        return ids.tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and the bounds of each text's ids. Null texts have none."""
        texts = texts.fill_null("").cast(pa.string())
        if self._pattern is None:
            return _join([self._whole(t) for t in texts.to_pylist()])
        parts = [self._slice(texts[a:b]) for a, b in hashing.text_slices(texts, SLICE_BYTES)]
        if not parts:
            return np.zeros(0, np.uint32), np.zeros(1, np.int64)
        sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
        return np.concatenate([ids for ids, _ in parts]), np.concatenate(([0], np.cumsum(sizes)))

    def _slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        bounds, data = hashing.text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        kinds, plain_text = _byte_kinds()
        if self._lower:
            data = plain_text[data]
        starts = _cuts(kinds[data], bounds)
        pieces = pa.StringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int32)),
                                             pa.py_buffer(data)).dictionary_encode()
        distinct, codes = pieces.dictionary.to_pylist(), pieces.indices.to_numpy()
        ids, ends = _gather(self._look_up(distinct), codes)
        firsts = np.searchsorted(starts, bounds)
        bounds = ends[firsts]
        # White space that only Unicode knows may run on across a cut; such texts are encoded whole.
        open_ended = np.array([p[-1].isspace() for p in distinct])
        if not open_ended.any():
            return ids, bounds
        open_ended = open_ended[codes]
        open_ended[firsts[1:][firsts[1:] > firsts[:-1]] - 1] = False
        odd = set(np.searchsorted(firsts, np.flatnonzero(open_ended), "right") - 1)
        return _join([self._whole(texts[i].as_py()) if i in odd else ids[bounds[i]:bounds[i + 1]].tobytes()
                      for i in range(len(texts))])

    def _look_up(self, pieces: list[str]) -> list[bytes]:
        if len(self._known) > CACHE_PIECES:
            self._known.clear()
        known = self._known
        for piece in pieces:
            if piece not in known:
                known[piece] = self._piece(piece)
        return [known[p] for p in pieces]


#: Kinds of bytes: white space; letters, digits and signs, which tokenizers never join with each other;
#: and bytes whose words need the tokenizer's full rules.
_SPACE, _LETTER, _DIGIT, _SIGN, _OTHER = range(5)


@cache
def _byte_kinds() -> tuple[np.ndarray, np.ndarray]:
    """The kind of each byte, and each byte in lower case with white space as a space."""
    kinds, plain = np.full(256, _OTHER, np.uint8), np.arange(256, dtype=np.uint8)
    for b in range(128):
        kinds[b] = (_SPACE if b == 32 or 9 <= b <= 13 else _LETTER if chr(b).isalpha() else _DIGIT if chr(b).isdigit()
                    else _OTHER if b < 32 or b == 127 or chr(b) in "'<" else _SIGN)
    # Latin letters with accents are 0xC3 and one more byte; 0x97 and 0xB7 would make signs of it.
    kinds[[0xC3, *range(0x80, 0xC0)]] = _LETTER
    kinds[[0x97, 0xB7]] = _OTHER
    plain[65:91] += 32
    plain[9:14] = 32
    return kinds, plain


def _cuts(kinds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin: at texts, at white-space runs, and between kinds in words of plain bytes only."""
    space = kinds == _SPACE
    cuts = space.copy()
    cuts[1:] &= ~space[:-1]
    cuts[bounds[:-1][bounds[:-1] < len(kinds)]] = True
    words = np.flatnonzero(cuts)
    plain = np.maximum.reduceat(kinds, words) < _OTHER
    inner = np.flatnonzero((kinds[1:] != kinds[:-1]) & ~space[:-1] & ~cuts[1:]) + 1
    inner = inner[plain[np.searchsorted(words, inner, "right") - 1]]
    cuts[inner] = True
    return np.flatnonzero(cuts)


def _join(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    bounds = np.cumsum([0, *map(len, parts)]) // 4
    return np.frombuffer(b"".join(parts), np.uint32), bounds


def _gather(parts: list[bytes], codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Put ``parts[c]`` for each c of ``codes`` behind each other; also return where each begins, and the end."""
    flat, begins = _join(parts)
    sizes = np.diff(begins)[codes]
    ends = np.concatenate(([0], np.cumsum(sizes)))
    return flat[np.arange(ends[-1]) + np.repeat(begins[codes] - ends[:-1], sizes)], ends


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A file of the vocabulary folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
