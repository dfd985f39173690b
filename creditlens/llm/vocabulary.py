"""Merge vocabularies of tokenizer files, as arrays, and memoised encoding of whole texts."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_CHUNKS = 500_000
_GROUP_CHARS = 1 << 22
_NEVER = np.iinfo(np.int64).max


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Content of a tokenizer file, read on the driver and sent to the workers (a few MB at most)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take letters from 256 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Merges:
    """Pair merges of a tokenizer file. Token ids index the arrays; rank -1 marks unmerged symbols."""

    def __init__(self, content: str) -> None:
        data = json.loads(content)
        self.ids: dict[str, int] = data["model"]["vocab"]
        self.special = {x["content"]: x["id"] for x in data["added_tokens"]}
        self.size = max([*self.ids.values(), *self.special.values()]) + 1
        pairs = [x.split(" ") if isinstance(x, str) else x for x in data["model"]["merges"]]
        left = np.array([self.ids[a] for a, _ in pairs], np.int64)
        right = np.array([self.ids[b] for _, b in pairs], np.int64)
        made = np.array([self.ids[a + b] for a, b in pairs], np.int64)
        self.rank = np.full(self.size, -1, np.int64)
        self.rank[made[::-1]] = np.arange(len(pairs))[::-1]
        self.left, self.right = np.arange(self.size), np.arange(self.size)
        first = self.rank[made] == np.arange(len(pairs))
        self.left[made[first]], self.right[made[first]] = left[first], right[first]
        key = left * self.size + right
        order = np.argsort(key, kind="stable")
        self._keys, self._ranks, self._made = key[order], order, made[order]

    def lookup(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged token of each pair; pairs that never merge get the largest integer and -1."""
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
        found = self._keys[at] == key
        return np.where(found, self._ranks[at], _NEVER), np.where(found, self._made[at], -1)


def merge_words(merges: Merges, symbols: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge all words at once: in each pass every word merges its own lowest-ranked pair.

    ``symbols`` holds the words' symbols one after another, ``sizes`` each word's number of
    them. Returns the surviving symbols and sizes in the same order.
    """
    word = np.repeat(np.arange(len(sizes)), sizes)
    final, owner = [], []
    rank, made = _pairs_within(merges, symbols, word)
    while len(symbols):
        first = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        size = np.diff(np.append(first, len(word)))
        low = np.repeat(np.minimum.reduceat(rank, first), size)
        done = low == _NEVER
        if done.any():
            final.append(symbols[done])
            owner.append(word[done])
            go = ~done
            symbols, word, rank, made, low = symbols[go], word[go], rank[go], made[go], low[go]
            if not len(symbols):
                break
        at = np.flatnonzero(rank == low)
        # In a run of overlapping equal pairs every other one merges, from the left.
        run = np.cumsum(np.concatenate([[True], np.diff(at) > 1]))
        at = at[(np.arange(len(at)) - np.searchsorted(run, run)) % 2 == 0]
        symbols[at] = made[at]
        stays = np.ones(len(symbols), bool)
        stays[at + 1] = False
        at = (np.cumsum(stays) - 1)[at]
        symbols, word, rank, made = symbols[stays], word[stays], rank[stays], made[stays]
        touched = np.zeros(len(symbols), bool)
        touched[at] = touched[at[at > 0] - 1] = True
        fresh = np.flatnonzero(touched)
        after = np.minimum(fresh + 1, len(symbols) - 1)
        rank[fresh], made[fresh] = merges.lookup(symbols[fresh], symbols[after])
        apart = (word[fresh] != word[after]) | (fresh == after)
        rank[fresh[apart]] = _NEVER
    if not final:
        return symbols, np.zeros(len(sizes), np.int64)
    symbols, word = np.concatenate(final), np.concatenate(owner)
    return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(sizes))


def _pairs_within(merges: Merges, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged token of each symbol with the next one of its word."""
    rank, made = np.full(len(symbols), _NEVER), np.full(len(symbols), -1, np.int64)
    if len(symbols) > 1:
        rank[:-1], made[:-1] = merges.lookup(symbols[:-1], symbols[1:])
        rank[:-1][word[1:] != word[:-1]] = _NEVER
    return rank, made


def _joined(found: list[bytes], at: np.ndarray, skipped: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The 32-bit ids ``found[i]`` for each i of ``at``, one after another, and the byte at which each ends.

    The places of ``at`` listed in ``skipped`` add nothing.
    """
    size = np.fromiter(map(len, found), np.int64, len(found)) // 4
    start = np.cumsum(size) - size
    taken = size[at]
    taken[skipped] = 0
    ends = np.cumsum(taken)
    source = np.repeat(start[at] - ends + taken, taken) + np.arange(ends[-1])
    return np.frombuffer(b"".join(found), "<u4")[source].tobytes(), ends * 4


class ChunkedEncoder:
    """Encodes texts as little-endian 32-bit ids, remembering the ids of space-separated chunks.

    Byte-level tokenizers split a text before a space that stands between other characters,
    so the chunks between such spaces can be encoded one by one. Texts in which a space
    touches other white space are encoded whole. ``encode`` takes a list of strings and
    whether they are such chunks, each with its space in front.
    """

    def __init__(self, encode: Callable[..., list[bytes]], special: dict[str, int]) -> None:
        self._encode, self._special = encode, special
        self._known: dict[str, bytes | None] = {}

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        group: list[str] = []
        chars = 0
        for text in texts:
            group.append(text)
            chars += len(text)
            if chars >= _GROUP_CHARS:
                yield from self._group(group)
                group, chars = [], 0
        yield from self._group(group)

    def _group(self, texts: list[str]) -> Iterator[bytes]:
        if not texts:
            return
        parts = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        chunks = parts.flatten().dictionary_encode()
        offsets, at = parts.offsets.to_numpy(), chunks.indices.to_numpy()
        first = offsets[:-1]
        found = self._chunk_ids(chunks.dictionary.to_numpy(zero_copy_only=False).tolist())
        odd = np.array([x is None for x in found])[at]
        odd[first] = False
        packed, ends = _joined([x or b"" for x in found], at, first)
        ends = ends[offsets[1:] - 1].tolist()
        heads = chunks.dictionary.take(chunks.indices.take(pa.array(first))).to_pylist()
        rows = zip(texts, heads, self._encode(heads, False), np.logical_or.reduceat(odd, first).tolist(), [0, *ends], ends)
        for text, head, head_ids, whole, start, end in rows:
            if any(x in text for x in self._special):
                yield self._whole(text)
            elif whole or head[-1:].isspace():
                yield self._encode([text], False)[0]
            else:
                yield head_ids + packed[start:end]

    def _chunk_ids(self, chunks: list[str]) -> list[bytes | None]:
        """Ids of each chunk with a space in front; None where white space touches that or the next space."""
        if len(self._known) > CACHED_CHUNKS:
            self._known.clear()
        new = [x for x in chunks if x not in self._known]
        plain = [x for x in new if x and x == x.strip()]
        self._known.update(dict.fromkeys(new))
        self._known.update(zip(plain, self._encode([f" {x}" for x in plain], True)))
        return list(map(self._known.__getitem__, chunks))

    def _whole(self, text: str) -> bytes:
        """Encode a text that holds strings of special tokens: each becomes its own id."""
        for mark, number in self._special.items():
            if mark in text:
                parts = [self._whole(x) for x in text.split(mark)]
                return number.to_bytes(4, "little").join(parts)
        return self._encode([text], False)[0] if text else b""
