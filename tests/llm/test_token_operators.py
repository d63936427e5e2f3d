"""Tokens, packing, training order and sharding: round trips and exact balances."""

import glob
import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from eventide.llm import histogram_sort, packing, training_order
from eventide.llm.queries import vocabulary


def ids_of(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [0]


def test_packed_pieces_hold_every_document_once(odd_docs):
    want = sorted((r["doc_id"] or -1, ids_of(r["text"])) for r in odd_docs.collect())
    rows = packing.pack(packing.tokenise(odd_docs, vocabulary(), 512), 512).collect()
    assert all(r["length"] == len(r["ids"]) // 4 <= 512 and (r["piece"] == 0 or r["length"] == 512) for r in rows)
    texts, open_texts = [], {}
    for r in sorted(rows, key=lambda r: (r["doc_id"] or -1, r["piece"], r["ids"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        if r["piece"] == 0:
            assert r["start"] == 0
            open_texts[r["doc_id"]] = ids
            texts.append((r["doc_id"] or -1, ids))
        else:
            assert r["start"] == len(open_texts[r["doc_id"]])
            open_texts[r["doc_id"]] += ids
    assert sorted(texts) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        ends = np.cumsum([0, *(n for _, n in sorted(placed))])
        assert [o for o, _ in sorted(placed)] == ends[:-1].tolist() and ends[-1] <= 512


def test_packing_comes_near_the_least_number_of_sequences(spark):
    rng = random.Random(4)
    pieces = spark.createDataFrame([(i, rng.randrange(1, 1500)) for i in range(3000)], "doc_id long, length long")
    packed = packing.pack(pieces)
    assert packed.select("sequence_id").distinct().count() <= 1.01 * sum(r["length"] for r in pieces.collect()) / 2048 + 1
    assert packing.pack(pieces.limit(0)).count() == 0


def test_migrating_bins_save_sequences(spark, monkeypatch):
    rng = random.Random(5)
    monkeypatch.setattr(packing, "CELL", 100)
    pieces = spark.createDataFrame([(i, rng.randrange(1, 900)) for i in range(3000)], "doc_id long, length long")

    def sequences():
        return packing.pack(pieces).select("sequence_id").distinct().count()
    joined = sequences()
    monkeypatch.setattr(packing, "MIGRATING_BINS", 0)
    assert joined < sequences()


def test_crossover_keeps_every_item_once():
    packer = packing.Packer(np.random.default_rng(1).integers(1, 60, 300), 100, 0)
    a, b = packer.best_fit([], list(range(300))), packer.best_fit([], list(range(299, -1, -1)))
    child = packer.cross(a, b)
    assert sorted(i for items in child for i in items) == list(range(300))
    assert all(packer.fill(items) <= 100 for items in child)


def test_slots_are_a_keyed_permutation():
    for size in (1, 2, 3, 17, 1000):
        assert sorted(training_order.permute(np.arange(size), size, 3)) == list(range(size))
    first, second = (training_order.permute(np.arange(1000), 1000, key) for key in (1, 2))
    assert (first != second).mean() > 0.9 and (first != np.arange(1000)).mean() > 0.9


def test_training_files_hold_each_sequence_at_its_slot(make_docs, odd_docs, scratch_dir):
    docs = odd_docs.union(make_docs([(i, f"document {i} " * 40) for i in range(50, 90)]))
    path = f"{scratch_dir}/order"
    rows = training_order.write_training_order(docs, vocabulary(), path, key=5, length=64, shard_size=50).collect()
    assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
    files = sorted(glob.glob(f"{path}/part-*"))
    assert [os.path.getsize(f) // training_order.record_bytes(64) for f in files[:-1]] == [50] * (len(files) - 1)
    records = np.concatenate([training_order.read_records(open(f, "rb").read(), 64) for f in files])
    total = sum(r["n_tokens"] for r in rows)
    assert total == sum(len(ids_of(r["text"])) for r in docs.collect())
    stored = np.sort(np.concatenate([records[r["slot"]][:r["n_tokens"]] for r in rows]))
    assert (stored == np.sort(np.concatenate([ids_of(r["text"]) for r in docs.collect()]))).all()
    one = next(r for r in rows if r["doc_ids"] == [60])
    assert set(records[one["slot"]][:one["n_tokens"]]) <= set(ids_of("document 60 " * 40))


def test_empty_training_order(no_docs, scratch_dir):
    assert training_order.write_training_order(no_docs, vocabulary(), f"{scratch_dir}/none").count() == 0


def test_shards_are_even_and_numbered_without_gaps(make_docs, odd_docs):
    rng = random.Random(6)
    rows = [(i, "one text in a third of all rows" if i % 3 == 0 else "x" * rng.randrange(200)) for i in range(3000)]
    shards = defaultdict(list)
    for r in histogram_sort.shard_documents(make_docs(rows), 10).collect():
        shards[r["shard"]].append((r["slot"], r["size"], r["key"]))
    sizes = [sum(size for _, size, _ in s) for s in shards.values()]
    assert len(sizes) == 10 and max(sizes) - min(sizes) < 0.05 * sum(sizes) / 10
    last = -1
    for shard in sorted(shards):
        found = sorted(shards[shard])
        assert [slot for slot, _, _ in found] == list(range(len(found)))
        keys = [key for _, _, key in found]
        assert keys == sorted(keys) and keys[0] > last
        last = keys[-1]
    assert histogram_sort.shard_documents(odd_docs, 40).count() == odd_docs.count()


def test_empty_table_has_no_shards(no_docs):
    assert histogram_sort.shard_documents(no_docs, 4).count() == 0
