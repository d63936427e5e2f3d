"""The language model: counts equal a plain version, probabilities are normalised, held-out texts gain."""

import math
import zlib
from collections import Counter

import numpy as np

from eventide.llm import log_bilinear
from eventide.llm.queries import language_model_scores


def test_scores_of_whole_documents(spark, tiny, words_of):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    held = {r["doc_id"]: zlib.crc32(str(r["doc_id"]).encode()) % 5 == 1 for r in docs}
    tokens = {r["doc_id"]: [*words_of(r["text"], lower=True), None] for r in docs}
    count = Counter(t for i, found in tokens.items() if not held[i] for t in found)
    total = sum(count.values())
    base = {i: sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in found) for i, found in tokens.items()}
    rows = language_model_scores(spark, tiny).collect()
    assert len(rows) == len(docs)
    for r in rows:
        found = tokens[r["doc_id"]]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (
            held[r["doc_id"]], len(found), sum(t in count for t in found), total)
        assert abs(r["base_score"] - base[r["doc_id"]]) < 1e-6 * len(found)
        assert r["score"] < 0
    assert sum(r["score"] for r in rows if r["held_out"]) > sum(r["base_score"] for r in rows if r["held_out"])


def test_words_beyond_the_broadcast_are_joined(make_docs, odd_docs, monkeypatch):
    docs = odd_docs.union(make_docs([(i, " ".join(f"w{j}" for j in range(i))) for i in range(50, 90)]))

    def scores():
        model = log_bilinear.fit(docs.where("doc_id is null or doc_id % 2 = 0"))
        return model, sorted((str(r[0]), *r[1:3], *(round(x, 5) for x in r[3:])) for r in log_bilinear.score(docs, model).collect())
    model, all_broadcast = scores()
    monkeypatch.setattr(log_bilinear, "BROADCAST_WORDS", 5)
    fewer, joined = scores()
    assert len(fewer.words.popular) <= 5 < len(model.words.popular)
    assert joined == all_broadcast and len(joined) == docs.count()


def test_all_next_words_have_probability_one_together(make_docs):
    model = log_bilinear.fit(make_docs([(i, "the cat sat on the mat and " + f"word{i}") for i in range(40)]))
    words, network = model.words, model.network
    table = {r["key"]: r["n"] for r in words.table.collect()}
    keys = np.array(sorted(table))
    classes = log_bilinear.class_of(keys, words.frequent)
    share = (np.array([table[k] for k in keys]) + 0.5) / words.mass[classes]
    unknown = 0.5 / words.mass[log_bilinear.FREQUENT:]
    every = np.arange(log_bilinear.CLASSES, dtype=np.uint16)
    before = np.repeat(classes[3:4], len(every))
    logits = (network.tables[1][before] + network.tables[2][before]) * network.tables[0][every]
    logits = logits.sum(axis=1) + network.tables[3][:, 0]
    chance = np.exp(logits - network.normalisers()[int(classes[3]) * (log_bilinear.CLASSES + 1)])
    assert abs((chance[classes] * share).sum() + (chance[log_bilinear.FREQUENT:] * unknown).sum()
               + chance[len(words.frequent):log_bilinear.FREQUENT].sum() - 1) < 1e-3


def test_no_text_to_learn_from(no_docs, odd_docs):
    model = log_bilinear.fit(no_docs)
    rows = log_bilinear.score(odd_docs, model).collect()
    assert len(rows) == odd_docs.count() and all(r["n_known"] == 0 and r["base_score"] == 0 for r in rows)
    assert log_bilinear.score(no_docs, model).count() == 0
