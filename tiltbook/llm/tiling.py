"""Greedy string tiling with running Karp-Rabin hashes (Wise, 1993), over words represented as 64-bit hashes."""

import re
from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np

# Hashes are polynomials modulo 2**64. The base is odd, so it has a modular inverse.
_BASE = 0x1E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
# Each Kana or Han character counts as a word, since these scripts are not space-delimited.
_CJK_CHAR = re.compile(r"[\u3040-\u30ff\u3400-\u9fff]")
# Long texts are hashed in chunks that end at word boundaries.
_TEXT_CHUNK = re.compile(r".{1,500000}\w*", re.DOTALL)
_FIRST_PLACES = 64


class Tile(NamedTuple):
    """A match of ``length`` consecutive words, with its start position in the document and in the item."""

    doc_start: int
    item_start: int
    length: int


class RollingHash:
    """Computes the Karp-Rabin hash of any slice of an integer sequence from precomputed prefix hashes."""

    def __init__(self, values: np.ndarray):
        weighted = values.astype(np.uint64) * np.cumprod(
            np.full(len(values), _BASE, np.uint64)
        )
        self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(weighted)])
        self._unshifts = np.cumprod(np.full(len(values), _BASE_INVERSE, np.uint64))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._unshifts[starts]


class Words:
    """A subsequence of a text's hashed ``words`` at increasing ``positions``. Matches never span a gap in positions."""

    def __init__(self, words: np.ndarray, positions: np.ndarray):
        self.words = words
        self.positions = positions
        self._hash = RollingHash(words)

    @classmethod
    def of(cls, text: str) -> "Words":
        """Tokenize ``text`` into alphanumeric words and hash them case-insensitively."""
        words = np.concatenate(
            [_hash_words(chunk[0]) for chunk in _TEXT_CHUNK.finditer(text or " ")]
        )
        return cls(words, np.arange(len(words)))

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every window of ``length`` consecutive words."""
        num_windows = max(len(self.words) - length + 1, 0)
        starts = np.flatnonzero(
            self.positions[length - 1 :] - self.positions[:num_windows] == length - 1
        )
        return starts, self._hash.between(starts, starts + length)

    def hash_of(self, start: int, length: int) -> np.ndarray:
        """Return the hash of one window as a single-element array."""
        return self._hash.between(np.array([start]), np.array([start + length]))

    def with_hash(
        self, starts: np.ndarray, length: int, target_hash: np.ndarray
    ) -> np.ndarray:
        """Filter ``starts`` to the windows of ``length`` consecutive words that hash to ``target_hash``."""
        starts = starts[(starts >= 0) & (starts + length <= len(self.words))]
        is_contiguous = (
            self.positions[starts + length - 1] - self.positions[starts] == length - 1
        )
        return starts[
            is_contiguous & (self._hash.between(starts, starts + length) == target_hash)
        ]


class SeedIndex:
    """A hash-sorted index of seeds (``min_match``-word windows), for matching one long document against many items."""

    def __init__(self, text: Words, min_match: int):
        starts, seeds = text.windows(min_match)
        order = np.argsort(seeds, kind="stable")
        self.text = text
        self.min_match = min_match
        self.starts = starts[order]
        self.seeds = seeds[order]

    def tiles(self, words: np.ndarray) -> list[Tile]:
        """Tile an item by repeatedly marking its longest unmarked match of at least ``min_match`` words in the document.

        Ties are broken by earliest position in the item, then in the document. A priority queue holds each item
        position with an upper bound on its match length. Marking can only shorten matches, so a popped match that
        reaches its bound is the longest remaining.
        """
        tiling = _Tiling(self, Words(words, np.arange(len(words))))
        heap = sorted((-length, start) for start, length in tiling.bounds())
        while heap:
            neg_length, start = heappop(heap)
            max_length = tiling.unmarked_words(start, -neg_length)
            if max_length < self.min_match:
                continue
            length, doc_start = tiling.longest_run(start, max_length)
            if length == -neg_length:
                tiling.mark(doc_start, start, length)
            elif length:
                heappush(heap, (-length, start))
        return tiling.tiles


class _Tiling:
    """Tracks the ``tiles`` found for one document and item, and searches their unmarked words for further matches."""

    def __init__(self, index: SeedIndex, item: Words):
        self.tiles: list[Tile] = []
        self._index, self._item = index, item
        seeds = item.windows(index.min_match)[1]
        self._lows = np.searchsorted(index.seeds, seeds, "left")
        self._counts = np.searchsorted(index.seeds, seeds, "right") - self._lows
        self._text_marks: set[int] = set()
        self._item_marks = bytearray(len(item.words))
        # Cache the latest word sequence with no unmarked match, keyed by its first seed.
        # Marks are never removed, so cached misses stay valid.
        self._missed: dict[int, np.ndarray] = {}

    def bounds(self) -> Iterator[tuple[int, int]]:
        """Return the item position of each shared seed and the word count spanned by consecutive shared seeds from it."""
        starts = np.flatnonzero(self._counts)
        unmatched = np.append(np.flatnonzero(self._counts == 0), len(self._counts))
        lengths = (
            unmatched[np.searchsorted(unmatched, starts)]
            - starts
            + self._index.min_match
            - 1
        )
        return zip(starts.tolist(), lengths.tolist(), strict=True)

    def unmarked_words(self, start: int, max_length: int) -> int:
        """Count the item's consecutive unmarked words from ``start``, up to ``max_length``."""
        first_marked = self._item_marks.find(1, start, start + max_length)
        return max_length if first_marked < 0 else first_marked - start

    def longest_run(self, start: int, max_length: int) -> tuple[int, int | None]:
        """Return the length and document index of the item's longest unmarked match from ``start``, or ``(0, None)``."""
        words = self._item.words[start:]
        seed = int(self._lows[start])
        if (cached_miss := self._missed.get(seed)) is not None and np.array_equal(
            words[: len(cached_miss)], cached_miss
        ):
            max_length = min(max_length, len(cached_miss) - 1)
        best_match = (0, None)
        min_length = self._index.min_match
        length = max_length
        while min_length <= max_length:
            doc_start = self._first_free(start, length)
            if doc_start is None:
                max_length, self._missed[seed] = length - 1, words[:length]
            else:
                best_match = (length, doc_start)
                min_length = length + 1
            length = (min_length + max_length) // 2
        return best_match

    def mark(self, doc_start: int, item_start: int, length: int) -> None:
        self.tiles.append(
            Tile(int(self._index.text.positions[doc_start]), item_start, length)
        )
        self._text_marks.update(range(doc_start, doc_start + length))
        self._item_marks[item_start : item_start + length] = b"\1" * length

    def _first_free(self, start: int, length: int) -> int | None:
        """Return the document index of the first fully unmarked occurrence of an item window, or ``None``.

        Only occurrences of the window's rarest seed are checked, in batches of increasing size, so a template repeated
        before every item in the document costs about the same as one that appears once.
        """
        text = self._index.text
        window = self._item.words[start : start + length]
        window_hash = self._item.hash_of(start, length)
        rarest_start = start + int(
            self._counts[start : start + length - self._index.min_match + 1].argmin()
        )
        candidates = self._index.starts[self._lows[rarest_start] :][
            : self._counts[rarest_start]
        ]
        batch_size = _FIRST_PLACES
        while len(candidates):
            for doc_start in text.with_hash(
                candidates[:batch_size] - (rarest_start - start), length, window_hash
            ).tolist():
                is_unmarked = self._text_marks.isdisjoint(
                    range(doc_start, doc_start + length)
                )
                if is_unmarked and np.array_equal(
                    text.words[doc_start : doc_start + length], window
                ):
                    return doc_start
            candidates = candidates[batch_size:]
            batch_size = 4 * batch_size
        return None


def _hash_words(text: str) -> np.ndarray:
    text = (
        text.lower() if text.isascii() else _CJK_CHAR.sub(r" \g<0> ", text.casefold())
    )
    characters = np.frombuffer(f" {text} ".encode("utf-32-le"), "<U1")
    is_word_char = np.strings.isalnum(characters)
    boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
    hashes = RollingHash(characters.view("<u4")).between(
        boundaries[::2], boundaries[1::2]
    )
    # The xorshift prevents characters in adjacent words from cancelling out when word hashes are combined into windows.
    return hashes ^ (hashes >> 29)
