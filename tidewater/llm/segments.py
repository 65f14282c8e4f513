"""Texts as sequences of space-delimited segments that are resolved once each.

Words repeat, so the costly part of tokenizing (pattern matching and merging) is
done once for each distinct segment that a worker meets. A segment is what lies
between two spaces. The table of segments is bounded: when it is full it is
emptied and filled anew, which costs time and changes no result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tidewater.llm.merging import PRETOKEN, PairMerger

TABLE_SIZE = 1_000_000
LONGEST_SEGMENT = 200


# Characters that all versions of Unicode treat alike, in composed form.
PLAIN = re.compile("[\t\n\r\x20-\x7e\xa1-\xac\xae-\u024f]*")
WORD_NORMALIZER = [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]


def pretokens(definition: dict) -> Callable[[str], list[str]] | None:
    """How a byte-level tokenizer cuts a plain text into pre-tokens, or None if its
    definition asks for steps that aren't known here."""
    steps, model = definition["pre_tokenizer"], definition["model"]
    if model["type"] != "BPE" or model.get("dropout") or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
        return None
    if definition["normalizer"] is None and steps["type"] == "ByteLevel" and steps["use_regex"] and not steps["add_prefix_space"]:
        return PRETOKEN.findall
    if (definition["normalizer"] or {}).get("normalizers") == WORD_NORMALIZER and [s["type"] for s in steps.get("pretokenizers", [])] == ["Split", "ByteLevel"]:
        cut, level = steps["pretokenizers"]
        if cut["behavior"] == "Removed" and cut["invert"] and "Regex" in cut["pattern"] and not level["use_regex"] and not level["add_prefix_space"]:
            word = regex.compile(cut["pattern"]["Regex"])
            return lambda text: word.findall(text.lower())
    return None


class SegmentTable:
    """Numbers for segments, and ragged values for each number.

    ``resolve`` takes new segment strings and returns (values, lengths): the
    values of all of them in one array, and how many each has. With
    ``keeps_space`` a segment's string starts with the space before it, and a
    text in which white space precedes a space can't be cut there.
    """

    def __init__(self, resolve, keeps_space: bool, size: int = TABLE_SIZE):
        self.resolve, self.keeps_space, self.size = resolve, keeps_space, size
        self.clear()

    def clear(self) -> None:
        self.number: dict[str, int] = {}
        self.values = np.zeros(1 << 16, np.uint32)
        self.used = 0
        self.starts = np.zeros(1 << 14, np.int64)
        self.lengths = np.zeros(1 << 14, np.int64)
        self.open = np.zeros(1 << 14, bool)

    def _grown(self, name: str, need: int) -> None:
        old = getattr(self, name)
        if need > len(old):
            new = np.zeros(max(need, 2 * len(old)), old.dtype)
            new[:len(old)] = old
            setattr(self, name, new)

    def add(self, keys: list[str]) -> None:
        """Resolve segments that the table lacks. A key that starts with a space
        stands for the first segment of a text, which has no space before it."""
        texts = [k[1:] if k[:1] == " " else " " + k for k in keys] if self.keeps_space else keys
        values, lengths = self.resolve(texts)
        first, last = len(self.number), len(self.number) + len(keys)
        for name in ("starts", "lengths", "open"):
            self._grown(name, last)
        self._grown("values", self.used + len(values))
        self.values[self.used:self.used + len(values)] = values
        self.lengths[first:last] = lengths
        self.starts[first:last] = self.used + np.cumsum(lengths) - lengths
        self.open[first:last] = [k.strip(" ") == "" or k[-1].isspace() for k in keys]
        self.used += len(values)
        self.number.update(zip(keys, range(first, last)))

    def numbers(self, texts: list[str], again: bool = False) -> list[np.ndarray | None]:
        """The segment numbers of each text, or None if it must be taken whole."""
        held, new = [], {}
        for text in texts:
            parts = text.split(" ")
            if self.keeps_space:
                parts[0] = " " + parts[0]
            found = np.fromiter(map(self.number.get, parts, repeat(-1)), np.int64, len(parts))
            missing = [parts[i] for i in np.flatnonzero(found < 0).tolist()]
            whole = bool(missing) and max(map(len, missing)) > LONGEST_SEGMENT
            if not whole:
                new.update(dict.fromkeys(missing))
            held.append((found, missing, whole))
        if new and len(self.number) + len(new) > self.size and not again:
            self.clear()
            return self.numbers(texts, again=True)
        if new:
            self.add([*(k for k in new if k[:1] == " "), *(k for k in new if k[:1] != " ")])
        out = []
        for found, missing, whole in held:
            if missing and not whole:
                found[found < 0] = [self.number[m] for m in missing]
            out.append(None if whole or self.keeps_space and self.open[found[:-1]].any() else found)
        return out

    def joined(self, found: np.ndarray) -> np.ndarray:
        """The values of these segments, one after the other."""
        lengths = self.lengths[found]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1]) + np.repeat(self.starts[found] - ends + lengths, lengths)
        return self.values[at]


class Encoder:
    """Ids of whole texts as the ``tokenizers`` library gives them.

    ``definition`` is the text of a tokenizer's JSON file. Texts are encoded
    without added special tokens; strings of special tokens inside texts are
    treated as the library does by default.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self.special = [t["content"] for t in parsed["added_tokens"]]
        self.split = pretokens(parsed)
        self.merger = PairMerger(parsed) if self.split else None
        self.table = SegmentTable(self._resolve, keeps_space='"use_regex": true' in json.dumps(parsed["pre_tokenizer"]))

    def _resolve(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many segments: those of plain characters are merged in arrays, the
        library encodes the others."""
        if not self.merger:
            return self._encode(texts)
        together = "".join(texts)
        plain = np.ones(len(texts), bool)
        if not PLAIN.fullmatch(together):
            plain = np.array([m is not None for m in map(PLAIN.fullmatch, texts)])
        if any(s in together for s in self.special):
            plain &= [not any(s in t for s in self.special) for t in texts]
        if plain.all():
            return self._merge(texts)
        # White space at a segment's edge would run into that of the next one.
        edge = np.array([t[-1:].isspace() or t[1:2].isspace() for t in texts])
        parts = [(np.flatnonzero(plain), self._merge), (np.flatnonzero(~plain & ~edge), self._encode), (np.flatnonzero(~plain & edge), self._encode_each)]
        found = [(at, *of([texts[i] for i in at])) for at, of in parts if len(at)]
        lengths, owner = np.zeros(len(texts), np.int64), np.concatenate([np.repeat(at, n) for at, _, n in found])
        for at, _, n in found:
            lengths[at] = n
        return np.concatenate([values for _, values, _ in found])[np.argsort(owner, kind="stable")], lengths

    def _merge(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        pieces = list(map(self.split, texts))
        many = np.fromiter(map(len, pieces), np.int64, len(pieces))
        if not many.any():
            return np.zeros(0, np.uint32), many
        counts, symbols = self.merger.merge([x.encode() for p in pieces for x in p])
        before = np.r_[0, np.cumsum(counts)]
        ends = np.cumsum(many)
        return symbols.astype(np.uint32), before[ends] - before[ends - many]

    def _encode_each(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.uint32), np.fromiter(map(len, found), np.int64, len(found))

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of segments from a few calls: the library reports where in
        the joined string each id starts. A text's first segment has no space
        that parts it from others, comes first here and is encoded on its own."""
        gap = 0 if self.table.keeps_space else 1
        values, lengths, a = [], [], 0
        while a < len(texts):
            some = texts[a:a + 1] if not gap and texts[a][:1] != " " else texts[a:a + 500]
            encoded = self.tokenizer.encode((" " * gap).join(some), add_special_tokens=False)
            ends = np.cumsum([len(t) + gap for t in some])
            at = np.array([x for x, _ in encoded.offsets], np.int64)
            lengths.append(np.diff(np.searchsorted(at, ends[:-1]), prepend=0, append=len(at)))
            values.append(np.array(encoded.ids, np.uint32))
            a += len(some)
        return np.concatenate(values), np.concatenate(lengths)

    def ids(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null and empty ones."""
        texts = [t or "" for t in texts]
        return [self.table.joined(found) if found is not None else np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
                for text, found in zip(texts, self.table.numbers(texts))]


def portions(batch: pa.RecordBatch, chars: int = 1_000_000, rows: int = 500) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Slices of a batch with their texts as strings, each slice of a bounded
    number of rows and, but for single texts, of bytes."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    a = 0
    while a < len(batch):
        before = sizes[a - 1] if a else 0
        b = min(a + rows, max(a + 1, int(np.searchsorted(sizes, before + chars, "right"))))
        part = batch.slice(a, b - a)
        yield part, part["text"].to_pylist()
        a = b


def annotated(docs: DataFrame, added: str, of: Callable[[list[str | None]], list[pa.Array]], keep: list[str] | None = None) -> DataFrame:
    """``docs`` with new columns that a function makes of many texts at a time.

    ``added`` declares them. ``keep`` names the columns to return with them
    (default: all); one of the same name as a new one is replaced.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in keep or docs.columns if c not in new.names]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in portions(batch):
                yield pa.RecordBatch.from_arrays([*[part[c] for c in kept], *of(texts)], names=[*kept, *new.names])

    return docs.select(*dict.fromkeys([*kept, "text"])).mapInArrow(each, StructType([*docs.select(*kept).schema.fields, *new.fields]))


_ENCODERS: dict[int, Encoder] = {}


def encoder(definition: str) -> Encoder:
    """This worker's encoder for a definition; later tasks find its table filled."""
    key = hash(definition)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition)
    return _ENCODERS[key]
