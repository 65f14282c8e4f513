"""Count the tokens of texts by merging pairs in whole arrays of pre-tokens."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from tidewater.llm.merging import PRETOKEN, PairMerger
from tidewater.llm.segments import SegmentTable, annotated

class MergeCounter:
    """Counts of a byte-level pair-merging tokenizer, from its JSON definition.

    Distinct segments of texts are resolved once, many at a time.
    """

    def __init__(self, definition: str):
        model = json.loads(definition)
        self.special = [t["content"] for t in model["added_tokens"]]
        self.split = regex.compile("|".join(map(regex.escape, sorted(self.special, key=len, reverse=True)))) if self.special else None
        self.merger = PairMerger(model)
        self.table = SegmentTable(self._resolve, keeps_space=True)

    def _resolve(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = [PRETOKEN.findall(t) for t in texts]
        many = np.fromiter(map(len, pieces), np.int64, len(pieces))
        counts, _ = self.merger.merge([x.encode() for p in pieces for x in p])
        ends = np.r_[0, np.cumsum(counts)]
        at = np.cumsum(many)
        return (ends[at] - ends[at - many]).astype(np.uint32), np.ones(len(texts), np.int64)

    def count(self, texts: list[str | None]) -> list[int]:
        """How many tokens each text has."""
        out, plain, owner = [0] * len(texts), [], []
        for i, text in enumerate(texts):
            parts = [text or ""]
            if text and any(s in text for s in self.special):
                out[i] = len(self.split.findall(text))
                parts = self.split.split(text)
            plain += parts
            owner += [i] * len(parts)
        for i, text, found in zip(owner, plain, self.table.numbers(plain)):
            if text:
                out[i] += int(self._resolve([text])[0][0] if found is None else self.table.values[self.table.starts[found]].sum())
        return out


_COUNTERS: dict[int, MergeCounter] = {}


def counter(definition: str) -> MergeCounter:
    key = hash(definition)
    if key not in _COUNTERS:
        _COUNTERS.clear()
        _COUNTERS[key] = MergeCounter(definition)
    return _COUNTERS[key]


def count_tokens(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of each text.

    ``tokenizer`` is the text of a byte-level tokenizer's JSON file. Counts are
    those of its library without begin or end tokens; a special token's string in
    a text counts as that token. Null and empty texts have none. ``keep`` names the
    columns to return besides (default: all).
    """
    def counts(texts: list[str | None]) -> list[pa.Array]:
        size = pc.fill_null(pc.binary_length(pa.array(texts, pa.string())), 0).cast(pa.int64())
        return [size, pa.array(counter(tokenizer).count(texts), pa.int64())]

    return annotated(docs, "n_bytes long, n_tokens long", counts, keep)
