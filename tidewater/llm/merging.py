"""Byte-pair merging of many pre-tokens at a time, in whole arrays."""

from __future__ import annotations

import numpy as np
import regex

PRETOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.int64(1 << 40)


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary:
    printable ones stand for themselves, the others follow from U+0100 on."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairMerger:
    """Merges the bytes of pre-tokens by a tokenizer's table of ranked pairs.

    ``definition`` is a tokenizer's parsed JSON. The pre-tokens lie in one array of
    symbols, and in each round every pre-token merges its pair of the lowest rank,
    all at the same time.
    """

    def __init__(self, definition: dict):
        vocab, end = definition["model"]["vocab"], definition["model"].get("end_of_word_suffix") or ""
        self.of_byte, self.of_last = np.zeros(256, np.int64), np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.of_byte[byte], self.of_last[byte] = vocab[letter], vocab[letter + end]
        merges = [m if isinstance(m, list) else m.split(" ") for m in definition["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        # Ranks of all pairs of bytes, and of those that end a pre-token.
        self.first, self.first_last = (self.rank(np.repeat(self.of_byte, 256), np.tile(right, 256)) for right in (self.of_byte, self.of_last))

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NONE)

    def merge(self, pretokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """How many symbols are left of each pre-token, and all symbols that are left.
        No pre-token may be empty."""
        lengths = np.fromiter(map(len, pretokens), np.int64, len(pretokens))
        out, final = lengths.copy(), []
        data = np.frombuffer(b"".join(pretokens), np.uint8)
        last = np.cumsum(lengths) - 1
        symbols = self.of_byte[data]
        symbols[last] = self.of_last[data[last]]
        owner = np.repeat(np.arange(len(pretokens)), lengths)
        both = np.r_[data[:-1].astype(np.int64) << 8 | data[1:], 0]
        pairs = self.first[both]
        final_pair = last[lengths > 1] - 1
        pairs[final_pair] = self.first_last[both[final_pair]]
        pairs[last] = NONE
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(pairs, starts)
            out[owner[starts]] = sizes
            active = lowest < NONE
            if not active.all():  # the others are final
                keep = np.repeat(active, sizes)
                final.append((owner[~keep], symbols[~keep]))
                symbols, owner, pairs, lowest, sizes = symbols[keep], owner[keep], pairs[keep], lowest[active], sizes[active]
                if not len(symbols):
                    break
            hit = pairs == np.repeat(lowest, sizes)
            at = np.flatnonzero(hit)
            if (hit[1:] & hit[:-1]).any():  # of pairs that overlap, as in "aaa", every other one from the left
                run = np.flatnonzero(np.r_[True, np.diff(at) > 1])
                at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))) % 2 == 0]
            symbols[at] = self.merged[pairs[at]]
            gone = np.zeros(len(symbols), bool)
            gone[at + 1] = True
            changed = np.zeros(len(symbols), bool)
            changed[at] = True
            symbols, owner, pairs, changed = symbols[~gone], owner[~gone], pairs[~gone], changed[~gone]
            changed[:-1] |= changed[1:]  # the pair before a merged symbol is new, too
            new = np.flatnonzero(changed)
            pairs[new] = NONE
            new = new[new < len(symbols) - 1]
            new = new[owner[new] == owner[new + 1]]
            pairs[new] = self.rank(symbols[new], symbols[new + 1])
        if not final:
            return out, symbols
        owner, symbols = (np.concatenate(x) for x in zip(*final))
        return out, symbols[np.argsort(owner, kind="stable")]
