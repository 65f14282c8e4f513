"""Identify the language of texts with a small recurrent network over bytes.

Two gated recurrent layers, one from either end, read a text's bytes; at every
position their states give the chances of each language, and a text's are the
mean over the positions of its letters. The network is trained here, by
backpropagation through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.segments import annotated

HIDDEN = 8
WINDOW = 32          # bytes of a training example
STEPS = 300
EXAMPLES = 384       # in each step
TRAINING_TEXTS = 600  # for each language
EXCERPT = 2_000       # characters
RANKED_PARTS = 64
STRETCH = 240        # bytes that are read in one go, and on either side of them
CONTEXT = 16         # some that only warm the states up
LETTER = regex.compile(r"\p{L}")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-x)), in place."""
    np.negative(x, out=x)
    np.exp(x, out=x)
    x += 1
    return np.reciprocal(x, out=x)


@dataclass
class LanguageModel:
    """Weights for both directions (first axis). Gates lie one below the other:
    update, reset, candidate."""
    names: list[str]
    table: np.ndarray      # 2 x 3h x 256, what each byte adds to the gates
    carry: np.ndarray      # 2 x 3h x h, from the state before
    out: np.ndarray        # languages x 2h
    bias: np.ndarray       # languages x 1

    def states(self, data: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States at each position of data (positions x texts): positions x 2h x texts.
        ``keep`` gets what training needs of each step."""
        steps, many = data.shape
        h = self.carry.shape[2]
        found = np.empty((steps, 2 * h, many), np.float32)
        given, moved = np.empty((3 * h, many), np.float32), np.empty((2 * h, many), np.float32)
        for way in (0, 1):
            state = np.zeros((h, many), np.float32)
            gates, offers = self.carry[way][:2 * h], self.carry[way][2 * h:]
            for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
                np.take(self.table[way], data[t], axis=1, out=given, mode="clip")
                np.matmul(gates, state, out=moved)
                moved += given[:2 * h]
                update, reset = _sigmoid(moved)[:h], moved[h:]
                offer = offers @ (reset * state)
                offer += given[2 * h:]
                np.tanh(offer, out=offer)
                if keep is not None:
                    keep.append((way, t, state, update.copy(), reset.copy(), offer))
                new = found[t, way * h:(way + 1) * h]
                np.subtract(state, offer, out=new)
                new *= update
                new += offer
                state = new
        return found

    def labels(self, states: np.ndarray) -> np.ndarray:
        """The chance of each language at each position: positions x languages x texts."""
        x = self.out @ states
        x += self.bias
        x -= x.max(1, keepdims=True)
        np.exp(x, out=x)
        x /= x.sum(1, keepdims=True)
        return x

    def predict(self, texts: list[str | None]) -> np.ndarray:
        """The mean chance of each language over each text's letters (rows)."""
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        many = np.array([-(-len(r) // STRETCH) for r in raw], np.int64)
        ends = np.cumsum(many)
        out = np.zeros((len(texts), len(self.names)))
        data = np.full(int(ends[-1]) * STRETCH + 2 * CONTEXT, 32, np.uint8)
        for text, n, end in zip(raw, many.tolist(), ends.tolist()):
            at = CONTEXT + (end - n) * STRETCH
            data[at:at + len(text)] = np.frombuffer(text, np.uint8)
        owner = np.repeat(np.arange(len(texts)), many)
        rows = np.lib.stride_tricks.as_strided(data, (len(owner), STRETCH + 2 * CONTEXT), (STRETCH, 1))
        for a in range(0, len(owner), 2048):
            part = np.ascontiguousarray(rows[a:a + 2048].T)
            chances = self.labels(self.states(part)[CONTEXT:-CONTEXT])
            part = part[CONTEXT:-CONTEXT]
            chances *= (((part | 32) - 97 < 26) | (part >= 128))[:, None]
            np.add.at(out, owner[a:a + 2048], chances.sum(0).T)
        return out / np.maximum(out.sum(1, keepdims=True), 1e-9)


def train(texts: list[bytes], labels: np.ndarray, names: list[str], steps: int = STEPS, seed: int = 3) -> LanguageModel:
    """Fit on windows of these texts, each language drawn as often."""
    rng, h, n = np.random.default_rng(seed), HIDDEN, len(names)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    model = LanguageModel(names, draw(2, 3 * h, 256), draw(2, 3 * h, h), draw(n, 2 * h), np.zeros((n, 1), np.float32))
    weights = [model.table, model.carry, model.out, model.bias]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    spaced = [b" " * (WINDOW // 2) + t + b" " * WINDOW for t in texts]
    data, sizes = np.frombuffer(b"".join(spaced), np.uint8), np.array([len(t) for t in spaced])
    starts, of = np.cumsum(sizes) - sizes, [np.flatnonzero(labels == k) for k in range(n)]
    byte = np.arange(256)
    for step in range(1, steps + 1):
        truth = rng.integers(0, n, EXAMPLES)
        text = np.array([of[k][int(u * len(of[k]))] for k, u in zip(truth, rng.random(EXAMPLES))])
        at = starts[text] + (rng.random(EXAMPLES) * (sizes[text] - WINDOW)).astype(np.int64)
        seen, keep = data[at + np.arange(WINDOW)[:, None]], []
        states = model.states(seen, keep)
        wrong = model.labels(states)
        wrong[:, truth, np.arange(EXAMPLES)] -= 1
        wrong /= WINDOW * EXAMPLES
        back = model.out.T @ wrong
        slopes = [np.zeros_like(model.table), np.zeros_like(model.carry), (wrong @ states.transpose(0, 2, 1)).sum(0), wrong.sum((0, 2))[:, None]]
        later, last = np.zeros((h, EXAMPLES), np.float32), 1
        for way, t, state, update, reset, offer in reversed(keep):
            if way != last:
                later, last = np.zeros_like(later), way
            d = back[t, way * h:(way + 1) * h] + later
            d_offer = d * (1 - update) * (1 - offer ** 2)
            through = model.carry[way][2 * h:].T @ d_offer
            gates = np.concatenate([d * (state - offer) * update * (1 - update), through * state * reset * (1 - reset)])
            later = d * update + through * reset + model.carry[way][:2 * h].T @ gates
            slopes[1][way][:2 * h] += gates @ state.T
            slopes[1][way][2 * h:] += d_offer @ (reset * state).T
            slopes[0][way] += np.concatenate([gates, d_offer]) @ (seen[t][:, None] == byte).astype(np.float32)
        rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
        for w, g, m, v in zip(weights, slopes, first, second):  # Adam
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return model


def train_language(labelled: DataFrame) -> LanguageModel:
    """Fit on ``labelled`` (text, lang): for each language, excerpts of at most
    2,000 characters from at most 600 different texts, texts and places picked by
    hash. Rows without a language or a letter are left out."""
    rows = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("hash"))
    # Copies are removed and groups of tasks ranked first, so that no task gets what all of them offer.
    picked = rows.select("lang", "hash").distinct().withColumn("part", F.spark_partition_id() % RANKED_PARTS)
    for group in (["lang", "part"], ["lang"]):
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        picked = picked.withColumn("rank", rank).where(F.col("rank") <= TRAINING_TEXTS)
    place = F.pmod(F.col("hash"), F.greatest(F.length("text") - EXCERPT, F.lit(1))) + 1
    excerpt = F.col("text").substr(place.cast("int"), F.lit(EXCERPT))
    found = rows.join(F.broadcast(picked.select("lang", "hash")), ["lang", "hash"]).select("lang", "hash", excerpt.alias("text"))
    found = found.groupBy("lang", "hash").agg(F.min("text").alias("text")).collect()
    found.sort(key=lambda r: (r["lang"], r["hash"], r["text"]))
    names = sorted({r["lang"] for r in found})
    if not names:
        return LanguageModel([], *[np.zeros(0, np.float32)] * 4)
    return train([r["text"].encode("utf-8", "surrogatepass") for r in found], np.array([names.index(r["lang"]) for r in found]), names)


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred``, the likeliest of the learned languages for the
    text, and ``score``, its chance. Texts that are null or have no letter are
    ``und`` with score 0, as is every text if nothing was learned. ``keep`` names
    the columns to return besides (default: all)."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def identified(texts: list[str | None]) -> list[pa.Array]:
        names = sent.value.names
        known = [i for i, t in enumerate(texts) if names and t and LETTER.search(t)]
        lang, score = ["und"] * len(texts), np.zeros(len(texts))
        if known:
            chances = sent.value.predict([texts[i] for i in known])
            score[known] = np.minimum(chances.max(1), 1)
            for i, k in zip(known, chances.argmax(1)):
                lang[i] = names[k]
        return [pa.array(lang), pa.array(score)]

    return annotated(docs, "lang_pred string, score double", identified, keep)
