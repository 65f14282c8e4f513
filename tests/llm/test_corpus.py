"""Near duplicates, mixing, sharding and the two text models on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from corpus_pipeline import mixture
from tests.llm.conftest import words
from tidewater.llm import common, language, simhash
from tidewater.llm.common import components, tied
from tidewater.llm.language import identify_language, train_language
from tidewater.llm.mixing import mix, permuted, target_words
from tidewater.llm.quality import score_quality, train_quality
from tidewater.llm.sharding import assign_shards
from tidewater.llm.simhash import near_duplicates


def plain_fingerprint(text):
    parts = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(parts[i:i + 3]), 42) for i in range(max(1, len(parts) - 2))] if parts else []
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def smallest_reached(ids, bits):
    root = dict(zip(ids, ids))
    changed = True
    while changed:
        changed = False
        for a, x in zip(ids, bits):
            for b, y in zip(ids, bits):
                if (x ^ y).bit_count() <= 3 and root[a] < root[b]:
                    root[b], changed = root[a], True
    return root


def test_near_duplicates_match_brute_force(docs, nothing, texts):
    rows = near_duplicates(docs).collect()
    bits = [plain_fingerprint(t) for t in texts]
    expected = smallest_reached(range(len(texts)), bits)
    assert len(rows) == len(texts) + 1
    assert all(r["bits"] % 2 ** 64 == bits[r["doc_id"]] and r["component_id"] == expected[r["doc_id"]] for r in rows)
    assert near_duplicates(nothing).count() == 0


@pytest.mark.parametrize("cell", [7, 20_000])
def test_links_connect_dense_groups(spark, cell):
    draw = random.Random(4)
    centres = [draw.getrandbits(64) for _ in range(12)]
    bits = sorted({c ^ sum(1 << draw.randrange(64) for _ in range(draw.randint(0, 3))) & (2 ** 64 - 1) for c in centres for _ in range(60)})
    prints = spark.createDataFrame([(i, b - (b >> 63 << 64)) for i, b in enumerate(bits)], "id long, bits long")
    found = dict(components(simhash.links(prints, 3, cell)).collect())
    assert {i: found.get(i, i) for i in range(len(bits))} == smallest_reached(range(len(bits)), bits)


def test_few_links_are_followed_without_joins(spark, monkeypatch):
    """Every join of a small table may be sent through the driver's memory."""
    plans, stored = [], common.stored
    monkeypatch.setattr(common, "stored", lambda df, purpose: plans.append(df._jdf.queryExecution().toString()) or stored(df, purpose))
    links = spark.createDataFrame([(i, i + 1) for i in range(9)] + [(20, 30), (30, 20), (7, 7)], "a long, b long")
    assert dict(components(links).collect()) == {**dict.fromkeys(range(10), 0), 20: 20, 30: 20}
    assert len(plans) > 2 and not any("Join" in p for p in plans)


def test_shards_move_only_into_a_new_one(docs, nothing):
    rows = assign_shards(docs, ["doc_id"], [1.0, 2.0, 1.0], [1.0, 2.0, 1.0, 1.0]).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and len(rows) == docs.count()
    assert assign_shards(nothing, ["doc_id"], [1.0]).count() == 0
    many = assign_shards(docs.sparkSession.range(20_000), ["id"], [1.0, 3.0]).groupBy("shard").count().collect()
    assert abs(dict(many)[1] / 20_000 - 0.75) < 0.02


def test_targets_stop_at_twice_the_size():
    assert target_words([10, 100, 1000], [5, 2, 1]) == [20, 200, 1445]
    assert target_words([0, 0], [5, 2]) == [0, 0] and target_words([], []) == []


def test_permutations_reach_every_index():
    import numpy as np
    for n in (1, 2, 5, 64, 1000):
        assert sorted(permuted(np.arange(n), np.full(n, n), np.full(n, 9))) == list(range(n))


def test_mixture_takes_near_its_targets(docs, nothing, texts):
    rows = mix(docs, block_words=16, shard_blocks=500).collect()
    taken, target, most = Counter(), {}, Counter()
    for r in rows:
        target[r["source"]] = r["target"]
        taken[r["source"]] += r["length"] if r["shard"] is not None else 0
        most[r["source"], r["row"], r["size"]] += r["length"] if r["shard"] is not None else 0
    assert all(abs(taken[s] - target[s]) <= 32 for s in target)
    assert all(n <= 2 * size for (_, _, size), n in most.items()) and len(most) == docs.count()
    key = lambda r: (r["doc_id"], r["row"], r["start"], r["shard"] is None, r["shard"] or 0, r["slot"] or 0)
    again = mix(docs, block_words=16, shard_blocks=500).collect()
    assert sorted(map(key, rows)) == sorted(map(key, again))
    assert mix(nothing).count() == 0 and mix(nothing, whole=True).count() == 0
    whole = mix(docs, block_words=16, whole=True, longest=1).where("shard is not null").select("text").distinct().collect()
    assert {r[0] for r in whole} <= set(texts)


def test_parts_of_a_mixture_carry_their_own_words(docs, texts):
    key = lambda r: (r["source"] or "", r["row"], r["start"], r["shard"] or -1, r["slot"] or -1)
    rows = sorted(mix(docs, block_words=16, shard_blocks=500, texts=True).collect(), key=key)
    plain = sorted(mix(docs, block_words=16, shard_blocks=500).collect(), key=key)
    assert [(*key(r), r["length"], r["at"]) for r in rows] == [(*key(r), r["length"], r["at"]) for r in plain]
    assert all(len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) == r["length"] for r in rows)
    parts = defaultdict(dict)
    for r in rows:
        parts[r["source"], r["row"], r["doc_id"]][r["start"]] = r["text"]
    assert all("".join(t or "" for _, t in sorted(found.items())) == (texts[doc] or "") for (_, _, doc), found in parts.items())


def test_whole_documents_are_moved_once(spark):
    docs = spark.createDataFrame([(i, words(i, 50), "ab"[i % 2]) for i in range(60)], "doc_id long, text string, source string")
    plan = mix(docs, whole=True).where("shard is not null")._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    assert len(moved) > 1 and sum(bool(re.search(r"\b(text|first)#", columns)) for columns in moved) == 1


def test_equal_documents_keep_a_place_each_in_a_mixture(spark):
    rows = [(None, "one two", "a", 1), (None, "one two", "a", 2), (None, None, "a", 3), (None, "", None, 4), (7, "one two", "a", 5), (7, "three", "a", 6), (7, "three", "a", 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, other long")
    found = mix(docs, whole=True, share=1, longest=1, block_words=1).dropDuplicates(["source", "row"])
    assert Counter((r["doc_id"], r["text"], r["source"], r["other"]) for r in found.collect()) == Counter(rows)


def test_mixture_stage_keeps_documents_together(spark):
    """One document holds most of its source; the others must come out uncut."""
    docs = spark.createDataFrame([(i, words(i, 60_000 if i == 0 else 100 + 1900 * (i % 7 == 0)), "ab"[i % 2], 0) for i in range(600)], "doc_id long, text string, source string, n_chars long")
    given = {r["doc_id"]: r["text"] for r in docs.collect()}
    taken, target = Counter(), {r["source"]: (r["source_size"], r["target"]) for r in mix(docs).select("source", "source_size", "target").distinct().collect()}
    parts = defaultdict(set)
    for r in mixture(spark, docs, "").collect():
        taken[r["source"]] += len(r["text"].split())
        assert r["n_chars"] == len(r["text"]) and (r["text"] == given[r["doc_id"]] or r["doc_id"] == 0)
        parts[r["doc_id"]].add(r["text"])
    assert all(abs(taken[s] - t) < 0.15 * t for s, (_, t) in target.items())
    assert len(parts[0]) > 3 and all(p in given[0] for p in parts[0]) and len(parts) > 500


def test_quality_follows_the_labels(spark, nothing):
    rows = [(i, words(i, 60) if i % 2 else " ".join(w.upper() + "!!" for w in words(i, 60).split()), i % 2) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 100").select("doc_id", F.col("truth").alias("quality"))
    found = score_quality(docs, train_quality(docs, labels)).collect()
    assert len(found) == 202 and all(r["predicted"] == r["truth"] for r in found if r["doc_id"] < 900)
    assert all(0 <= r["score"] <= 1 for r in found)
    none = train_quality(nothing, labels)
    assert {r["score"] for r in score_quality(docs, none).collect()} == {0.5} and score_quality(nothing, none).count() == 0


def test_quality_tells_texts_by_their_words(spark):
    """Both kinds have the same word lengths, letters and punctuation."""
    draw = random.Random(6)
    pairs = [["".join(draw.choice("abcdefghij") for _ in range(n)) for _ in (0, 1)] for n in [2, 3, 4, 5, 6, 7, 8] * 30]
    rows = []
    for i in range(150):
        some = draw.choices(pairs, k=40)
        rows += [(2 * i + kind, " ".join(p[kind] for p in some) + ".", kind) for kind in (0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth int")
    labels = docs.where("doc_id < 200").select("doc_id", F.col("truth").alias("quality"))
    found = score_quality(docs.where("doc_id >= 200"), train_quality(docs, labels)).collect()
    assert len(found) == 100 and all(r["predicted"] == r["truth"] for r in found)


def test_language_of_invented_tongues(spark, nothing):
    def text(i, letters):
        draw = random.Random(i)
        return " ".join("".join(draw.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, text(i, ("abcde", "stuvw")[i % 2]), ("x", "y")[i % 2]) for i in range(120)]
    docs = spark.createDataFrame([*rows, (900, None, "x"), (901, "12 34 !", None)], "doc_id long, text string, lang string")
    model = train_language(docs.where("doc_id < 60"))
    found = {r["doc_id"]: r for r in identify_language(docs, model).collect()}
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.8 for i, r in found.items() if i < 900)
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and len(found) == 122
    empty = train_language(docs.where("false"))
    assert {r["lang_pred"] for r in identify_language(docs, empty).collect()} == {"und"} and identify_language(docs.where("false"), model).count() == 0


def test_copies_do_not_fill_the_language_sample(spark, monkeypatch):
    taught = []
    monkeypatch.setattr(language, "train", lambda texts, labels, names: taught.extend(texts))
    copied = min((words(i, 9) for i in range(50)), key=lambda t: xxhash.xxh64_intdigest(t.encode(), 42) ^ 1 << 63)
    rows = [(words(i, 9), "x") for i in range(50)] + [(copied, "x")] * 700
    train_language(spark.createDataFrame(rows, "text string, lang string").repartition(3))
    assert sorted(taught) == sorted(words(i, 9).encode() for i in range(50))


def test_a_large_group_is_spread_over_tasks(spark):
    """One node links 100,000 others, without Spark choosing broadcasts itself."""
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in plain}
    for k, v in plain.items():
        spark.conf.set(k, v)
    try:
        links = spark.range(1, 110_001, 1, 8).selectExpr("if(id <= 100000, 0, id + 1000000) a", "id b")
        assert tied(links).groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0] < 50_000
        found = components(links).groupBy("root").count()
        assert found.agg(F.count("*"), F.max("count"), F.min("count")).first()[:] == (10_001, 100_001, 2)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
