"""Token ids of whole texts, with the ids of repeated words remembered between texts."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

# Python counts these four separators as white space, tokenizers do not.
SEPARATORS = re.compile("[\x1c-\x1f]")
# A text is cut only where such white space follows another character, and between a letter
# of ASCII and one of the marks below; no token of the two kinds of vocabulary crosses such a place.
SPACES = " \t\n\r\f\v"
SPACE = np.isin(np.arange(256), np.frombuffer(SPACES.encode(), np.uint8))
BLOCK_BYTES = 8_000_000
# Marks that always stand apart from the letters before them.
SINGLE_MARKS = frozenset(".,;:!?")
MARK = np.isin(np.arange(256), [ord(mark) for mark in SINGLE_MARKS])
LETTER = np.array([chr(byte).isalpha() and byte < 128 for byte in range(256)])
# The published split patterns of the two kinds: white space kept before a word, or dropped.
PIECES_WITH_SPACE = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES_ALONE = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in byte-level vocabularies.

    Bytes that print as one Latin-1 character stand for themselves, the others for the
    characters from 256 on, in order.
    """
    prints = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    return {byte: 256 + k for k, byte in enumerate(b for b in range(256) if b not in prints)}


class WordMemo:
    """Values of words, worked out in batches and kept for later texts.

    Holds two generations of about ``size`` words each. When the younger is full it
    replaces the older, so frequent words stay and memory is bounded.
    """

    def __init__(self, values_of: Callable[[list], Iterable], size: int = 300_000):
        self.values_of, self.size = values_of, size
        self.young: dict = {}
        self.old: dict = {}

    def values(self, words: Iterable) -> dict:
        """A mapping that holds at least ``words``."""
        if len(self.young) > self.size:
            self.old, self.young = self.young, {}
        young, old = self.young, self.old
        missing = set(words).difference(young)
        if missing:
            young.update((word, old[word]) for word in missing if word in old)
            new = [word for word in missing if word not in old]
            young.update(zip(new, self.values_of(new), strict=True))
        return young


class _ByteLetters(dict):
    """For ``str.translate``: each character as the letters that stand for its UTF-8 bytes."""

    def __init__(self):
        self.letters = byte_letters()

    def __missing__(self, code: int) -> str:
        self[code] = chr(code).encode().decode("latin-1").translate(self.letters)
        return self[code]


class _Remembered(dict):
    """Ids of words, worked out at the first lookup unless ``older`` has them."""

    def __init__(self, ids_of: Callable[[str], bytes], older: dict[str, bytes]):
        self.ids_of, self.older = ids_of, older

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self.ids_of(word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts with a ``tokenizers`` file into unsigned 32-bit ids.

    ``keeps_space`` tells whether the vocabulary encodes white space. Strings of special
    tokens inside a text are ordinary text. The texts of a block are cut into words, and only
    distinct words are looked up. Words are remembered in two generations of about ``size`` each.
    The younger replaces the older when it is full, so frequent words stay.
    """

    def __init__(self, path: str, keeps_space: bool, size: int = 600_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.tokenize = self.tokenizer.model.tokenize
        self.normalizer = self.tokenizer.normalizer
        self.keeps_space, self.size = keeps_space, size
        self.split = regex.compile(PIECES_WITH_SPACE if keeps_space else PIECES_ALONE).findall
        self.letters = _ByteLetters()
        self.known = _Remembered(self._word, {})

    def _piece(self, piece: str) -> bytes:
        """Ids of one piece that the vocabulary's merges apply to."""
        # Of the printing characters of ASCII, all but the space stand for themselves.
        text = piece.replace(" ", self.letters[32]) if piece.isascii() and piece.isprintable() else piece.translate(self.letters)
        return struct.pack("<%dI" % len(ids := [token.id for token in self.tokenize(text)]), *ids)

    def _word(self, word: str) -> bytes:
        whole = word
        if self.normalizer:
            # Below U+0130 letters are composed already, and each has one lower-case letter.
            word = word.lower() if word.isascii() or max(word) < "\u0130" else self.normalizer.normalize_str(word)
        if not self.keeps_space:
            word = word.strip(SPACES)
        letters = word[1:] if word[:1] == " " else word
        if letters.isalpha():
            return self._piece(word)
        if letters[-1:] in SINGLE_MARKS and letters[:-1].isalpha():
            return self.known[word[:-1]] + self.known[word[-1]]
        if SEPARATORS.search(whole):
            ids = self.tokenizer.encode(whole, add_special_tokens=False).ids
            return struct.pack(f"<{len(ids)}I", *ids)
        pieces = self.split(word)
        return self._piece(pieces[0]) if len(pieces) == 1 else b"".join(map(self.known.__getitem__, pieces))

    def _encode_block(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``texts``, and where each text begins among them."""
        texts = pa.concat_arrays([texts])  # in a buffer of its own
        bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[: bounds[-1]]
        space = SPACE[data]
        begins = space.copy()
        begins[1:] &= ~space[:-1]
        begins[1:] |= MARK[data[1:]] & LETTER[data[:-1]]
        begins[bounds[:-1][np.diff(bounds) > 0]] = True
        places = np.flatnonzero(begins).astype(np.int32)
        cuts = np.append(places, bounds[-1]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(places), pa.py_buffer(cuts), texts.buffers()[2]).dictionary_encode()
        if len(self.known) > self.size:
            self.known.older = {}
            self.known = _Remembered(self._word, self.known)
        found = list(map(self.known.__getitem__, words.dictionary.to_numpy(zero_copy_only=False).tolist()))
        ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
        word = words.indices.to_numpy()
        size = sizes[word]
        ends = np.concatenate([[0], np.cumsum(size)])
        # A word's ids lie in a row among the distinct ones, and come to lie in a row among all.
        shift = (np.cumsum(sizes) - sizes)[word] - ends[:-1]
        return ids[np.arange(ends[-1]) + np.repeat(shift, size)], ends[np.searchsorted(places, bounds)]

    def encode_all(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text; a null one has none."""
        texts = texts.fill_null("")
        block = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // BLOCK_BYTES
        edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(texts)]
        for first, last in zip(edges, edges[1:]):
            if first < last:
                ids, bounds = self._encode_block(texts.slice(first, last - first))
                yield from map(ids.__getitem__, map(slice, bounds[:-1].tolist(), bounds[1:].tolist()))

    def encode(self, text: str) -> bytes:
        """The ids of one text as little-endian numbers."""
        return next(self.encode_all(pa.array([text]))).tobytes()


@lru_cache(maxsize=2)
def encoder(path: str, keeps_space: bool) -> TextEncoder:
    """One encoder per worker process, kept between tasks."""
    return TextEncoder(path, keeps_space)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
