"""Language-model scores of texts from a log-bilinear neural model.

The model predicts a word's class from the two words before it. The most frequent words are classes of
their own; all others share classes by their last two bytes, and within such a class a word is as likely
as its count in the corpus says. The prediction is the sum of one vector for each of the two words; its
product with a class's vector, plus that class's bias, is the class's logit.

Training is noise-contrastive: true classes are told from classes drawn by their frequency, so a step
never touches the whole vocabulary. Every training text takes part once. Tasks train copies of the model
on their own texts, and the copies are averaged after each of a few rounds.

Logits depend on two classes only, so all normalisers fit in a table, which batched matrix products fill
once. A token's probability is therefore exactly normalised, over the known words and one unknown word a
class. Counts of the most frequent words are broadcast up to a fixed number; those of the others are
joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.texts import LOWER, Chunk, chunks, lists, mix
from eventide.llm.vectors import SCHEMA, count_keys, segments, tree_sum
from eventide.session import new_work_dir

FREQUENT, ENDINGS = 768, 256
CLASSES = FREQUENT + ENDINGS
#: How many words at most have their counts broadcast.
BROADCAST_WORDS = 1 << 20
END = 0


def tokens_of(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text and a final ``END``, as keys, and how many tokens each text has.

    A key is a word's hash, except that its low byte stands for the word's last two bytes.
    """
    last = chunk.data[chunk.end - 1].astype(np.uint64) * np.uint64(256) + chunk.data[np.maximum(chunk.end - 2, chunk.start)]
    keys = (chunk.hashes() & ~np.uint64(ENDINGS - 1)) | (mix(last) % np.uint64(ENDINGS))
    return np.insert(keys.view(np.int64), chunk.first[1:], END), chunk.n_words + 1


@dataclass
class Words:
    """Counts of the training words."""
    table: DataFrame  # key, n of every word
    tokens: int
    distinct: int
    frequent: np.ndarray  # keys that are classes of their own, sorted
    mass: np.ndarray  # summed counts of each class's words, with a half for each word
    popular: np.ndarray  # keys whose counts are broadcast, sorted
    counts: np.ndarray


def class_of(keys: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """The class of each token."""
    classes = FREQUENT + (keys & (ENDINGS - 1))
    if len(frequent):
        at = np.minimum(np.searchsorted(frequent, keys), len(frequent) - 1)
        classes = np.where(frequent[at] == keys, at, classes)
    return classes.astype(np.uint16)


def count_words(docs: DataFrame) -> Words:
    """Count every word of ``docs`` (text)."""
    path = new_work_dir(docs.sparkSession, "word-counts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return count_keys(tokens_of(chunk)[0] for batch in batches for chunk in chunks(batch.column(0), LOWER))

    (docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).write.parquet(path))
    table = docs.sparkSession.read.parquet(path)
    ending = F.col("key").bitwiseAND(ENDINGS - 1)
    mass = np.zeros(CLASSES)
    for end, distinct, n in table.groupBy(ending).agg(F.count("*"), F.sum("n")).toLocalIterator():
        mass[FREQUENT + end] = n + 0.5 * distinct
    tokens, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = table.orderBy(F.desc("n"), "key").limit(FREQUENT).toArrow().sort_by("key")
    frequent, counts = top["key"].to_numpy(), top["n"].to_numpy()
    mass[:len(frequent)] = counts + 0.5
    np.subtract.at(mass, FREQUENT + (frequent & (ENDINGS - 1)), counts + 0.5)
    mass[FREQUENT:] += 0.5  # the unknown word of each class
    size = F.floor(8 * F.log2("n"))
    least, words = 0, 0
    for step, n in sorted(table.groupBy(size).count().collect(), reverse=True):
        words += n
        if words > BROADCAST_WORDS:
            least = step + 1
            break
    popular = table.where(size >= least).toArrow().sort_by("key")
    return Words(table, tokens, distinct, frequent, mass, popular["key"].to_numpy(), popular["n"].to_numpy())


def contexts(classes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The class before each token and the one before that; a text begins after two ends."""
    before = np.append(np.uint16(end), classes[:-1])
    earlier = np.append(np.uint16(end), before[:-1])
    return before, np.where(before == end, np.uint16(end), earlier)


class Network:
    """The model's vectors of predicted classes, of the word before, of the one before that, and biases."""

    def __init__(self, share: np.ndarray, size: int = 16, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.tables = [rng.normal(0, 0.1, (CLASSES, size)).astype(np.float32) for _ in range(3)]
        self.log_share = np.log(share).astype(np.float32)
        self.tables.append(self.log_share[:, None].copy())
        self.squares = [np.full(CLASSES, 0.01, np.float32) for _ in self.tables]
        self.steps = np.cumsum(share)[:-1]

    def flat(self) -> np.ndarray:
        return np.concatenate([t.reshape(-1) for t in (*self.tables, *self.squares)]).astype(np.float64)

    def load(self, numbers: np.ndarray) -> None:
        at = 0
        for table in (*self.tables, *self.squares):
            table[...] = numbers[at:at + table.size].reshape(table.shape)
            at += table.size

    def _step(self, table: int, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Add up the gradients of equal rows and move each row against its sum."""
        order = np.argsort(rows, kind="stable")
        sorted_rows = rows.take(order)
        first = np.flatnonzero(np.append(True, sorted_rows[1:] != sorted_rows[:-1]))
        at, total = sorted_rows[first], np.add.reduceat(gradient.take(order, 0), first, axis=0)
        self.squares[table][at] += np.einsum("ij,ij->i", total, total) / np.float32(total.shape[1])
        self.tables[table][at] -= rate * total / np.sqrt(self.squares[table][at])[:, None]

    def train(self, classes: np.ndarray, end: int, rng: np.random.Generator, rate: float = 0.1, batch: int = 1024,
              noise: int = 64) -> None:
        """One pass of noise-contrastive steps over a run of tokens."""
        target, one, two, bias = self.tables
        before, earlier = contexts(classes, end)
        for low in range(0, len(classes), batch):
            true, a, b = (x[low:low + batch] for x in (classes, before, earlier))
            drawn = np.searchsorted(self.steps, rng.random(noise)).astype(np.uint16)
            predicted, wanted, other = one.take(a, 0) + two.take(b, 0), target.take(true, 0), target.take(drawn, 0)
            odds = bias[:, 0] - self.log_share - np.float32(np.log(noise))
            right = np.einsum("ij,ij->i", predicted, wanted) + odds.take(true)
            wrong = predicted @ other.T + odds.take(drawn)
            right = np.tanh(right / 2) / 2 - np.float32(0.5)  # the gradient of each logit
            wrong = np.tanh(wrong / 2) / 2 + np.float32(0.5)
            change = right[:, None] * wanted + wrong @ other
            rows = np.append(true, drawn)
            self._step(0, rows, np.concatenate([right[:, None] * predicted, wrong.T @ predicted]), rate)
            self._step(3, rows, np.append(right, wrong.sum(axis=0))[:, None], rate)
            self._step(1, a, change, rate)
            self._step(2, b, change, rate)

    def normalisers(self) -> np.ndarray:
        """The log of the summed exponentials of all logits, for each pair of classes before a token."""
        target, one, two, bias = self.tables
        table = np.zeros((CLASSES, CLASSES), np.float32)
        for i in range(CLASSES):
            table[i] = np.log(np.exp((one[i] + two) @ target.T + bias[:, 0]).sum(axis=1))
        return table.reshape(-1)

    def log_probability(self, classes: np.ndarray, end: int, normalisers: np.ndarray) -> np.ndarray:
        """The natural log of the probability of each token's class."""
        target, one, two, bias = self.tables
        before, earlier = contexts(classes, end)
        logit = np.einsum("ij,ij->i", one.take(before, 0) + two.take(earlier, 0), target.take(classes, 0))
        return logit + bias[:, 0].take(classes) - normalisers.take(before * np.int64(CLASSES) + earlier)


@dataclass
class Model:
    words: Words
    network: Network


def fit(docs: DataFrame, rounds: int = 4, task_tokens: int = 2_000_000) -> Model:
    """Train on every text of ``docs`` (doc_id, text), which are dealt to ``rounds`` rounds.

    A task trains on about ``task_tokens`` tokens over all rounds, or on a partition if that holds more.
    Null texts are empty. Without any row, all classes are equally likely.
    """
    words = count_words(docs)
    share = words.mass + 0.5
    network = Network(share / share.sum())
    end = int(class_of(np.array([END]), words.frequent)[0])
    tasks = 1 + words.tokens // task_tokens
    parameters = len(network.flat())
    for turn in range(rounds):
        shared = docs.sparkSession.sparkContext.broadcast((network, words.frequent))

        def train(batches: Iterator[pa.RecordBatch], turn=turn, shared=shared) -> Iterator[pa.RecordBatch]:
            copy, frequent = shared.value
            task, seen = TaskContext.get().partitionId(), 0
            rng = np.random.default_rng((turn, task))
            for batch in batches:
                for chunk in chunks(batch.column(0), LOWER):
                    classes = class_of(tokens_of(chunk)[0], frequent)
                    copy.train(classes, end, rng)
                    seen += len(classes)
            yield segments(np.append(copy.flat(), 1.0) * seen, task)

        part = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds)) == turn).select("text").coalesce(tasks)
        total = tree_sum(part.mapInArrow(train, SCHEMA), parameters + 1, np.float64, tasks)
        if total[-1]:
            network.load(total[:-1] / total[-1])
    return Model(words, network)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, base_score, score.

    ``score`` is the log10 probability of the whole text by the model, and ``base_score`` the one by word
    counts alone. ``n_known`` counts tokens that occur in the training texts. A null or empty text is one
    token, the end.
    """
    spark, words, network = docs.sparkSession, model.words, model.network
    path = new_work_dir(spark, "text-scores")
    end = int(class_of(np.array([END]), words.frequent)[0])
    # a word of its own has its class's whole probability, others their share of it
    shared = spark.sparkContext.broadcast((
        network, network.normalisers(), np.log10(np.maximum(words.mass, 0.5)), words.frequent, words.popular, np.log10(words.counts + 0.5)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, normalisers, log_mass, frequent, popular, log_counts = shared.value
        for batch in batches:
            for chunk in chunks(batch.column(1), LOWER):
                keys, n_tokens = tokens_of(chunk)
                first = np.append(0, np.cumsum(n_tokens))
                classes = class_of(keys, frequent)
                modelled = network.log_probability(classes, end, normalisers) / np.log(10) - log_mass[classes]
                at = np.minimum(np.searchsorted(popular, keys), max(0, len(popular) - 1))
                known = popular[at] == keys if len(popular) else np.zeros(len(keys), bool)
                counted = np.zeros(len(keys))
                counted[known] = log_counts[at[known]]
                rare = np.append(0, np.cumsum(~known))[first]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(chunk.low, len(n_tokens)), pa.array(n_tokens),
                    *(pa.array(np.add.reduceat(values, first[:-1])) for values in (modelled, counted)), lists(keys[~known], rare)],
                    ["doc_id", "n_tokens", "modelled", "counted", "rare"])

    kind = dict(docs.dtypes)["doc_id"]
    (docs.select("doc_id", "text").mapInArrow(judge, f"doc_id {kind}, n_tokens long, modelled double, counted double, rare array<long>")
     .withColumn("row", F.monotonically_increasing_id()).write.parquet(path))
    stored = spark.read.parquet(path)
    # counts of the words that are not broadcast; those without one are unknown
    found = (stored.select("row", F.explode("rare").alias("key")).join(words.table, "key").groupBy("row")
             .agg(F.sum(F.log10(F.col("n") + 0.5)).alias("rare_counted"), F.count("*").alias("n_found")))
    unknown = F.size("rare") - F.coalesce("n_found", F.lit(0))
    counted = F.col("counted") + F.coalesce("rare_counted", F.lit(0.0)) + unknown * float(np.log10(0.5))
    base = float(np.log10(words.tokens + 0.5 * (words.distinct + 1)))
    return stored.join(found, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_tokens") - unknown).alias("n_known"),
        (counted - F.col("n_tokens") * base).alias("base_score"), (counted + F.col("modelled")).alias("score"))
