"""Vectorised byte-level BPE merges for batches of short words."""

import numpy as np
import pandas as pd

from hitledger.llm.arrays import Ragged


def byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible, else a character from U+0100 up."""
    invisible = [
        byte for byte in range(256) if not chr(byte).isprintable() or chr(byte) == " "
    ]
    return [chr(256 + invisible.index(b) if b in invisible else b) for b in range(256)]


class BpeModel:
    """The ``model`` section of a vocabulary file, which must have a token for every byte."""

    def __init__(self, model: dict) -> None:
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._inner = np.array([vocab[symbol] for symbol in byte_symbols()], np.int32)
        self._final = np.array(
            [vocab[symbol + suffix] for symbol in byte_symbols()], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], "int64"
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int32
        )

    def encode(self, words: Ragged) -> Ragged:
        """Encode each non-empty row of bytes as token ids.

        Each word's lowest-ranked pair is merged, leftmost first on ties, until no merge applies.
        Words with the same number of symbols are processed together as a matrix. After each merge
        step they are batched with the words that are one symbol shorter.
        """
        lengths = words.lengths
        max_length = lengths.max(initial=1)
        token_ids = np.empty(len(words.values), np.int32)
        is_filled = np.zeros(len(words.values), bool)
        starts = np.empty(0, np.int64)
        symbols = np.empty((0, max_length), np.int32)
        ranks = np.empty((0, max_length), np.uint32)
        for width in range(max_length, 0, -1):
            new_starts = words.offsets[:-1][lengths == width]
            new_symbols, new_ranks = self._spell(
                words.values[new_starts[:, None] + np.arange(width)]
            )
            starts = np.concatenate([starts, new_starts])
            symbols = np.vstack([symbols, new_symbols])
            ranks = np.vstack([ranks, new_ranks])

            merge_cols = ranks.argmin(axis=1)
            done = ranks[np.arange(len(merge_cols)), merge_cols] >= len(self._merged)
            positions = starts[done, None] + np.arange(width)
            token_ids[positions], is_filled[positions] = symbols[done], True
            starts = starts[~done]
            symbols, ranks = self._merge(
                symbols[~done], ranks[~done], merge_cols[~done]
            )
        return words.holding(token_ids).where(is_filled)

    def _spell(self, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map rows of bytes to symbol ids and the merge rank of the pair starting at each one."""
        symbols = self._inner[word_bytes]
        symbols[:, -1] = self._final[word_bytes[:, -1]]
        ranks = np.full(symbols.shape, len(self._merged), np.uint32)
        ranks[:, :-1] = self._rank(symbols[:, :-1], symbols[:, 1:])
        return symbols, ranks

    def _merge(
        self, symbols: np.ndarray, ranks: np.ndarray, merge_cols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the pair at the given column of each row, re-ranking only the adjacent pairs."""
        rows = np.arange(len(merge_cols))
        width = symbols.shape[1] - 1
        keep_mask = np.ones(symbols.size, bool)
        keep_mask[rows * (width + 1) + merge_cols + 1] = False
        symbols = symbols.ravel()[keep_mask]
        ranks = ranks.ravel()[keep_mask]
        flat_indices = rows * width + merge_cols
        symbols[flat_indices] = self._merged[ranks[flat_indices]]
        ranks[flat_indices] = len(self._merged)
        changed = np.concatenate(
            [flat_indices[merge_cols > 0] - 1, flat_indices[merge_cols < width - 1]]
        )
        ranks[changed] = self._rank(symbols[changed], symbols[changed + 1])
        return symbols.reshape(len(merge_cols), width), ranks.reshape(
            len(merge_cols), width
        )

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up merge ranks. An unknown pair gives -1, which wraps to the maximum uint32 rank."""
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )
