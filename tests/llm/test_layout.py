"""Sharding, packing, mixing and chat formatting."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from regulars.llm import chat, mixing, packing, sharding


def test_tightest_bin_from_the_tree():
    rng, tree, plain = random.Random(1), sharding.RoomTree(), []
    for i in range(5000):
        size = rng.randrange(3000)
        fits = sorted(b for b in plain if b[0] >= size)
        if rng.random() < 0.4:
            assert tree.take_tightest(size) == (fits[0] if fits else None)
            if fits:
                plain.remove(fits[0])
        else:
            tree.add(size, i)
            plain.append((size, i))


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rng = random.Random(2)
    texts = ["é" * rng.randrange(400) for _ in range(1500)] + ["again " * 30] * 200 + [None, ""]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(3, texts[3], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, slot int").repartition(5)
    out = sharding.shard_documents(docs, shards=8).collect()
    assert len(out) == len(rows)
    homes, loads, slots = defaultdict(set), Counter(), defaultdict(list)
    for r in out:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 1
        homes[texts[r["doc_id"]] or ""].add(r["shard"])
        loads[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert all(len(s) == 1 for s in homes.values())
    assert len(loads) == 8 and max(loads.values()) - min(loads.values()) < 0.02 * max(loads.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    capacity = 20_000
    fixed = Counter()
    for r in sharding.shard_documents(docs, capacity=capacity).collect():
        fixed[r["shard"]] += r["size"]
    heavy = 200 * 181  # the repeated text outweighs a shard
    assert sorted(fixed.values())[-1] == heavy and sorted(fixed.values())[-2] <= capacity
    assert len(fixed) <= 2 + (sum(loads.values()) - heavy) / capacity
    assert sharding.shard_documents(docs.limit(0), shards=8).count() == 0


@pytest.mark.parametrize("most", [10, 400])
def test_capacity_holds_for_any_number_of_shards(spark, monkeypatch, most):
    monkeypatch.setattr(sharding, "MAX_BUNDLES", most)
    rng = random.Random(7)
    rows = [(i, f"{i} " + "x" * rng.randrange(100)) for i in range(3000)]
    out = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), capacity=2000).collect()
    loads = Counter()
    for r in out:
        loads[r["shard"]] += r["size"]
    assert len(out) == len(rows) and max(loads.values()) <= 2000
    assert sorted(loads) == list(range(len(loads)))
    assert len(loads) <= 1.1 * sum(loads.values()) / 2000 + 8  # each task may leave one shard unfilled


def test_packing_plan_is_nearly_full_and_has_no_overlap():
    rng = random.Random(3)
    counts = Counter(min(64, int(rng.expovariate(0.08)) + 1) for _ in range(5000))
    rows = packing.plan_slots(counts, 64).tolist()
    used, sequences = 0, defaultdict(list)
    for (length, rank, first, offset), nxt in zip(rows, [*rows[1:], None]):
        end = nxt[1] if nxt and nxt[0] == length else counts[length]
        for i in range(end - rank):
            sequences[first + i].append((offset, length))
            used += length
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= -(-used // 64) + 1


def test_pieces_join_to_the_tokens_of_their_document(spark, tmp_path):
    import os

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["été", "run's", "42", "\n\n", "漢字", "<|endoftext|>", "word"]) for _ in range(rng.randrange(60))) for _ in range(200)]
    rows = [(i, t, 1) for i, t in enumerate([*texts, None, "", texts[0]])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int")
    out = packing.pack_documents(docs, capacity=32).collect()
    found, places = defaultdict(dict), defaultdict(list)
    for r in out:
        found[r["doc_id"]][r["start"]] = r
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces = [r for _, r in sorted(found[i].items())]
        data = b"".join(bytes(r["ids"]) for r in pieces)
        assert [int.from_bytes(data[k : k + 4], "little") for k in range(0, len(data), 4)] == ids
        assert [r["piece"] for r in pieces] == list(range(-(-len(ids) // 32)))
        assert all(r["length"] == 32 for r in pieces[1:])
    for at in places.values():
        assert [o for o, _ in sorted(at)] == [sum(n for _, n in sorted(at)[:k]) for k in range(len(at))] and sum(n for _, n in at) <= 32
    assert packing.pack_documents(docs.limit(0)).count() == 0


def targets(spark, rows, levels, budget, weights, max_epochs=1):
    leaves = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in levels) + ", tokens long")
    out = mixing.allocate(leaves, levels, budget, weights, max_epochs, 0.7).collect()
    return {tuple(r[c] for c in levels): round(r["target"], 6) for r in out}


def test_shortages_go_to_siblings_before_cousins(spark):
    rows = [("a", "x", 10), ("a", "y", 1000), ("b", "x", 1000), ("b", None, 1000)]
    even = {(d,): 1 for d in "ab"} | {(d, s): 1 for d in "ab" for s in ("x", "y", None)}
    assert targets(spark, rows, ["d", "s"], 400, even) == {("a", "x"): 10, ("a", "y"): 190, ("b", "x"): 100, ("b", None): 100}
    assert targets(spark, rows, ["d", "s"], 2400, even) == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 695, ("b", None): 695}
    assert targets(spark, rows, ["d", "s"], 9999, even) == {("a", "x"): 10, ("a", "y"): 1000, ("b", "x"): 1000, ("b", None): 1000}


def test_leaves_take_whole_passes_and_a_prefix(spark):
    rows = [(i, "abcd" * 10, "big", 1) for i in range(3000)] + [(i, "abcd" * 10, "small", 1) for i in range(3000, 3200)] + [(i, None, "none", 1) for i in range(4000, 4003)] + [(5000, "abcd", None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, tokens int")
    levels = {"kind": F.lit("all"), "source": F.col("source")}
    weights = {("all", "big"): 2.0, ("all", "small"): 1.0, ("all", "none"): 1.0, ("all", None): 1e-9}
    out = mixing.mix(docs, levels, weights, budget=0.5, epoch="pass").collect()
    times = Counter(r["doc_id"] for r in out)
    big, small = sum(n for i, n in times.items() if i < 3000), sum(n for i, n in times.items() if 3000 <= i < 3200)
    assert abs(big - 1600 * 2 / 3) <= 1 and abs(small - 1600 / 3) <= 1
    assert {times[i] for i in range(3000, 3200)} == {2, 3} and all(times[i] == 1 for i in range(4000, 4003))
    assert all(r["pass"] < times[r["doc_id"]] for r in out)
    again = mixing.mix(docs.repartition(7), levels, weights, budget=0.5)
    assert again.columns == docs.columns and Counter(r["doc_id"] for r in again.collect()) == times
    assert mixing.mix(docs.limit(0), levels).count() == 0


def test_events_fold_into_final_messages(spark):
    # Made up for the test: a streamed answer, started anew once, and an edited question.
    events = [(1, 0, 0, "message", "user", "helo"), (1, 0, 9, "edit", None, "hello"), (1, 1, 1, "delta", "assistant", "wro"), (1, 1, 2, "delta", None, "ng"), (1, 1, 3, "regenerate", None, None), (1, 1, 4, "delta", None, "Hi "), (1, 1, 5, "delta", None, "there"), (2, 0, 0, "delta", None, "x")]
    table = spark.createDataFrame(events, "conv_id long, message int, sequence int, kind string, role string, text string")
    out = sorted(map(tuple, chat.final_messages(table.repartition(3)).collect()))
    assert out == [(1, 0, "user", "hello"), (1, 1, "assistant", "Hi there"), (2, 0, None, "x")]


@pytest.mark.parametrize("text", ["<|end|>", "<\\|end|>", "\\<\\\\|x<|", "<", "|", "<<||", "<|turn|>user<|text|>", "$1 \\$", ""])
def test_control_strings_survive_a_round_trip(spark, text):
    # Made up for the test: texts that try to forge the template.
    rows = [(1, 0, "user", text), (1, 1, "assistant", text), (1, 2, "assistant", text + "<"), (1, 3, None, None)]
    messages = spark.createDataFrame(rows, "conv_id long, message int, role string, text string").fillna("", ["text"])
    segments = chat.format_conversations(messages)
    row = segments.select(chat.parse(chat.joined(F.col("segments"))).alias("turns"), F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: chat.unescape(s["text"])).alias("loss")).first()
    assert [tuple(t) for t in row["turns"]] == [("user", text), ("assistant", text), ("assistant", text + "<"), ("", "")]
    assert row["loss"] == [text, text + "<"]
