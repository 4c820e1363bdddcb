"""Byte-pair merges as a streaming transducer (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).

Unread symbols can change earlier tokens only through a chain of merges of increasing rank, each of which extends
one token further back. The longest such chain depends only on the merge list and defines its lookahead. A token that
ends at least that far before the last symbol read is final, so any word can be encoded with a fixed-size window.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

Merge = tuple[str, str]

# Sentinel ranks for a pair with no merge rule and for a pair whose rank must be looked up again.
_NO_MERGE = np.iinfo(np.int32).max
_STALE = -1


def compute_lookahead_bound(
    merges: Sequence[Merge], end_of_word_suffix: str = ""
) -> int:
    """Return an upper bound on the number of following symbols that can affect a token.

    Processes the merges in rank order, tracking how far from the unread input each token can start while being the
    first unstable token. A merge whose right token is unstable makes its left token unstable too.
    """
    max_distance: dict[str, int] = {}
    for left, right in merges:
        if left + right in max_distance:
            raise ValueError(
                f"{left + right!r} is made twice, or used before it is made"
            )
        distance_via_right = max_distance.setdefault(right, 0) + len(
            left.removesuffix(end_of_word_suffix)
        )
        max_distance[left] = max_distance[left + right] = max(
            max_distance.get(left, 0), distance_via_right
        )
    return max(max_distance.values(), default=0)


class MergeTransducer:
    """Encodes words from symbol ids to token ids, vectorized with NumPy across all words in a call."""

    def __init__(
        self,
        merges: Sequence[Merge],
        vocab: Mapping[str, int],
        end_of_word_suffix: str = "",
        stride: int = 4096,
    ):
        self.lookahead = compute_lookahead_bound(merges, end_of_word_suffix)
        self._widths = np.ones(max(vocab.values()) + 1, np.int32)
        for left, right in merges:
            self._widths[vocab[left + right]] = (
                self._widths[vocab[left]] + self._widths[vocab[right]]
            )
        self.window = self.lookahead + max(stride, int(self._widths.max()))
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges], dtype=np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

    def encode(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the non-empty words concatenated in ``symbols``. Return the token ids and per-word token counts."""
        word_ends = np.cumsum(lengths)
        word_ids = np.arange(len(lengths))
        cursors = word_ends - lengths
        token_chunks = [symbols[:0]]
        word_id_chunks = [word_ids[:0]]
        while len(word_ids):
            remaining = word_ends[word_ids] - cursors
            sizes = np.minimum(remaining, self.window)
            starts = np.cumsum(sizes) - sizes
            tokens, window_ids = self._merge(
                symbols[np.repeat(cursors - starts, sizes) + np.arange(sizes.sum())],
                sizes,
            )

            widths = self._widths[tokens]
            is_stable = (
                np.cumsum(widths)
                <= (starts + sizes - self.lookahead * (sizes < remaining))[window_ids]
            )
            token_chunks.append(tokens[is_stable])
            word_id_chunks.append(word_ids[window_ids[is_stable]])

            consumed = np.bincount(
                window_ids[is_stable], widths[is_stable], len(word_ids)
            ).astype(np.int64)
            word_ids = word_ids[consumed < remaining]
            cursors = (cursors + consumed)[consumed < remaining]
        tokens, word_ids = _sort_tokens_by_word(token_chunks, word_id_chunks)
        return tokens, np.bincount(word_ids, minlength=len(lengths))

    def _merge(
        self, tokens: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply each window's lowest-rank merge until none remain. Return the tokens and their window ids."""
        window_ids = np.arange(len(sizes), dtype=np.int32)
        ranks = self._ranks(tokens, np.arange(len(tokens)))
        done_tokens, done_window_ids = [], []
        while len(window_ids):
            ends = np.cumsum(sizes)
            ranks[ends - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, ends - sizes)
            is_done = min_ranks == _NO_MERGE
            min_ranks = np.repeat(min_ranks, sizes)
            keep_mask = min_ranks != _NO_MERGE
            done_tokens.append(tokens[~keep_mask])
            done_window_ids.append(np.repeat(window_ids[is_done], sizes[is_done]))

            positions = _drop_overlapping_merges(
                np.flatnonzero((ranks == min_ranks) & keep_mask)
            )
            tokens[positions] = self._merged[ranks[positions]]
            ranks[positions], keep_mask[positions + 1] = _STALE, False
            window_ids = window_ids[~is_done]
            sizes = np.add.reduceat(keep_mask, ends - sizes, dtype=np.int64)[~is_done]
            tokens = tokens[keep_mask]
            ranks = ranks[keep_mask]
            positions = np.flatnonzero(ranks == _STALE)
            stale_positions = np.concatenate([positions - 1, positions])
            ranks[stale_positions] = self._ranks(tokens, stale_positions)
        return _sort_tokens_by_word(done_tokens, done_window_ids)

    def _ranks(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Look up the merge rank of the token pair starting at each position."""
        ranks = self._pairs.get_indexer(
            tokens[positions].astype(np.int64) << 32
            | tokens.take(positions + 1, mode="clip")
        )
        return np.where(ranks < 0, _NO_MERGE, ranks).astype(np.int32)


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other merge, starting from the left, in each run of consecutive positions (e.g. a repeated letter)."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) & 1 == 0]


def _sort_tokens_by_word(
    tokens: list[np.ndarray], word_ids: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    all_word_ids = np.concatenate(word_ids)
    order = np.argsort(all_word_ids, kind="stable")
    return np.concatenate(tokens)[order], all_word_ids[order]
