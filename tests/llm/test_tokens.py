"""Token counts, packed sequences and token files against the tokenizer's library."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.common import tokenizer_file
from tidewater.llm.packing import SEQUENCE, cut_lengths, pack
from tidewater.llm.segments import Encoder
from tidewater.llm.token_counts import count_tokens
from tidewater.llm.token_files import TokenFile, read_token_files, write_token_files

BYTES, WORDS = "byte_bpe_50k.json", "word_bpe_49k.json"


def encoded(name, texts):
    tokenizer = Tokenizer.from_str(tokenizer_file(name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_segments_give_the_ids_of_whole_texts(name, texts):
    encoder, expected = Encoder(tokenizer_file(name)), encoded(name, texts)
    encoder.table.size = 2000  # the table overflows on the way
    for some in (texts, texts[::-1]):
        assert [x.tolist() for x in encoder.ids(some)] == (expected if some is texts else expected[::-1])


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_ids_of_odd_texts(name):
    """Made-up texts of white space, marks, contractions and rare letters side by side."""
    draw = random.Random(8)
    pool = ["'s", "'T", "'ll", " ", "  ", "\n", "\t", "\r\n", "\x85", "\xa0", "é", "É", "İ", "ß", "ſ", "Å", "日", "🙂", "e\u0301", "1", "½", "<|endoftext|>", "<|", "_", "WORLD", "x" * 30, "٣", "ªº", "\x1c"]
    odd = ["".join(draw.choice(pool) for _ in range(draw.randint(1, 14))) for _ in range(5000)]
    assert [x.tolist() for x in Encoder(tokenizer_file(name)).ids(odd)] == encoded(name, odd)


def test_counts(docs, nothing, texts):
    rows = count_tokens(docs, tokenizer_file(BYTES)).collect()
    expected = encoded(BYTES, texts)
    assert len(rows) == docs.count() and rows[0]["source"] is not False
    assert all(r["n_tokens"] == len(expected[r["doc_id"]]) and r["n_bytes"] == len((texts[r["doc_id"]] or "").encode()) for r in rows)
    assert count_tokens(nothing, tokenizer_file(BYTES)).count() == 0


def test_cut_lengths_keep_every_token():
    for n in range(1, 5000):
        assert sum(cut_lengths(n)) == n and max(cut_lengths(n)) <= SEQUENCE and min(cut_lengths(n)) > 0


def test_packed_pieces_hold_each_id_once(docs, nothing, texts):
    rows = pack(docs, tokenizer_file(BYTES)).collect()
    expected = [[*ids, 1] for ids in encoded(BYTES, texts)]
    sequences, found = {}, {}
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == expected[r["doc_id"]][r["start"]:r["start"] + r["length"]] and r["doc_tokens"] == len(expected[r["doc_id"]])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        found[r["doc_id"]] = found.get(r["doc_id"], 0) + len(ids)
    assert found == {i: len(ids) * (2 if i == 7 else 1) for i, ids in enumerate(expected)}
    padding = 0
    for pieces in sequences.values():
        pieces.sort()
        total = sum(n for _, n in pieces)
        assert [at for at, _ in pieces] == [sum(n for _, n in pieces[:k]) for k in range(len(pieces))] and total <= SEQUENCE
        padding += 0 if total & (total - 1) == 0 else SEQUENCE - total
    assert padding < 0.02 * sum(found.values())
    assert pack(nothing, tokenizer_file(BYTES)).count() == 0


def test_token_files_round_trip(spark, docs, nothing, texts):
    files = write_token_files(docs, tokenizer_file(WORDS), file_docs=20)
    rows = sorted(read_token_files(files).collect(), key=lambda r: r["start"])
    expected = [[*ids, 1] for ids in encoded(WORDS, texts)]
    expected.insert(7, expected[7])
    assert files.count() > 2
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in rows] == expected
    assert [r["start"] for r in rows] == [sum(map(len, expected[:k])) for k in range(len(expected))]
    with pytest.raises(ValueError):
        TokenFile(files.first()["path"], b"another dictionary")
    assert read_token_files(write_token_files(nothing, tokenizer_file(WORDS))).count() == 0
