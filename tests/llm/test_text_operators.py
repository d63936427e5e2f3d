"""Operators on single texts and shared passages, against plain Python versions."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from eventide.llm import decontamination, line_frequency, passages, shingle_join, stages, texts

WORDS = [a + b for a in "ka lo mi nu re so ta ve".split() for b in "ba de fi go hu ja ke li mo".split()]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def nested(rows):
    """Rows that share an id side by side."""
    found = {}
    for r in rows:
        found.setdefault(r["doc_id"], []).append(r)
    return found


def related_texts(seed=3, families=12):
    """Made-up texts: originals, exact copies, lightly and heavily edited ones."""
    rng, rows = random.Random(seed), []
    for _ in range(families):
        words = sentence(rng, rng.choice([3, 30, 200])).split()
        for edits in (0, 0, 1, 2, 6):
            copy = list(words)
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    rng.shuffle(rows)
    return rows


def test_counts_match_a_plain_version(odd_docs, make_docs, words_of):
    rng = random.Random(1)
    line = sentence(rng, 6)
    rows = [(i, "\n".join(rng.choice([line, line + " ", sentence(rng, rng.randrange(9)), "", "# *| <x>"]) for _ in range(20)))
            for i in range(100, 130)] + [tuple(r)[:2] for r in odd_docs.collect()]
    want = Counter()
    for doc_id, text in rows:
        words = words_of(text)
        lines = [x for x in (text or "").split("\n") if words_of(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 8)) if seen[w] > 1 else set()
        want[doc_id, len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
             len(lines) - len(set(lines)), len(covered), len(words) < 20 or 100 * len(covered) > 30 * len(words)] += 1
    got = line_frequency.judge_documents(make_docs(rows)).collect()
    assert Counter(tuple(r)[:7] for r in got) == want


def test_lines_of_many_documents_are_removed(spark):
    # made-up pages: a footer on every page of one host, and one page that is little else
    rng = random.Random(2)
    footer = "Accept all COOKIES 7 times"
    rows = [(i, sentence(rng, 30) + "\n" + footer.replace("7", str(i)), "a" if i < 6 else "b") for i in range(9)]
    rows.append((9, "\n".join([footer] * 4 + [sentence(rng, 3)]), "a"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = line_frequency.judge_documents(docs, max_documents=5, max_repeat_percent=100)
    found = {r["doc_id"]: (r["removed_lines"], r["kept"]) for r in judged.collect()}
    assert [found[i] for i in range(6)] == [([1], True)] * 6
    assert [found[i] for i in range(6, 9)] == [([], True)] * 3
    assert found[9] == ([0, 1, 2, 3], False)
    joined = docs.join(judged.select("doc_id", "removed_lines"), "doc_id").where("doc_id = 0")
    assert joined.select(line_frequency.without_lines(joined["text"], joined["removed_lines"])).first()[0] == rows[0][1].split("\n")[0]


def test_the_line_limit_follows_the_size_of_the_host(spark):
    # made-up pages: a footer on every page of a small host, and on one page in fifty of a large one
    rng = random.Random(4)
    footer = "all rights reserved"
    rows = [(i, sentence(rng, 30) + "\n" + (footer if i < 20 or i % 50 == 0 else "no footer " + sentence(rng, 3)), "small" if i < 20 else "large")
            for i in range(1020)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = line_frequency.judge_documents(docs).where("removed_words > 0").collect()
    assert sorted(r["doc_id"] for r in judged) == list(range(20))


def test_copies_of_a_text_keep_their_lines(spark):
    # made-up pages: one text stored 30 times beside ten others
    rng = random.Random(6)
    copied = "\n".join(sentence(rng, 10) for _ in range(4))
    rows = [(i, copied if i < 30 else sentence(rng, 30), "a") for i in range(40)]
    judged = line_frequency.judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {(r["removed_words"], r["kept"]) for r in judged.collect()} == {(0, True)}


def test_empty_tables(no_docs, spark):
    assert line_frequency.judge_documents(no_docs).count() == 0
    assert shingle_join.similar_documents(no_docs).count() == 0
    assert passages.remove_repeated_passages(no_docs).count() == 0
    items = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_overlaps(no_docs, items).count() == 0


def similar_components(rows, words_of, words, percent):
    sets = {}
    for doc_id, text in rows:
        w = words_of(text, lower=True)
        sets[doc_id] = {tuple(w[i:i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set())
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]) and component[a] != component[b]:
                low, high = sorted((component[a], component[b]))
                component = {k: low if v == high else v for k, v in component.items()}
    return {i: (len(sets[i]), component[i]) for i in sets}


def test_similar_documents_match_all_pairs(make_docs, words_of):
    rows = related_texts()
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.similar_documents(make_docs(rows), 4, 85).collect()}
    assert got == similar_components(rows, words_of, 4, 85)
    assert len({c for _, c in got.values()}) < len(rows) - 10


def test_large_groups_are_dealt_out_without_losing_links(spark, make_docs):
    from eventide.llm.groups import deal_pairs
    rows = spark.createDataFrame([(k, i, 1) for k, n in ((1, 40), (2, 3)) for i in range(n)], "key long, member long, one long")
    dealt = deal_pairs(rows, "key", "one", "member", 8).collect()
    cells = {}
    for r in dealt:
        cells.setdefault(r["cell"], set()).add((r["key"], r["member"]))
    assert max(map(len, cells.values())) < 40
    met = {(a, b) for c in cells.values() for a in c for b in c}
    assert all(((k, a), (k, b)) in met for k, n in ((1, 40), (2, 3)) for a in range(n) for b in range(n))


def test_similar_documents_of_odd_rows(odd_docs):
    found = nested(shingle_join.similar_documents(odd_docs).collect())
    assert [found[i][0]["n_shingles"] for i in (1, 2, 3)] == [0, 0, 0]
    assert {r["component_id"] for r in found[4]} == {4} and len(found[4]) == 3
    assert found[None][0]["component_id"] is None


def test_repeated_passages_match_a_plain_version(make_docs, words_of):
    rng = random.Random(5)
    shared = [sentence(rng, 35) for _ in range(4)] + ["yes no " * 30]
    rows = [(i, "  ".join(rng.choice([*shared, sentence(rng, 15)]) for _ in range(4))) for i in range(40)]
    seen, want = set(), {}
    for doc_id, text in rows:
        words, removed = words_of(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            removed |= set(range(i, i + 20)) if window in seen else set()
            seen.add(window)
        want[doc_id] = (b" ".join(w for i, w in enumerate(words) if i not in removed).decode(), len(words), len(removed))
    rng.shuffle(rows)
    got = passages.remove_repeated_passages(make_docs(rows)).withColumn("text", passages.joined_words(F.col("text"))).collect()
    assert {r["doc_id"]: (r["text"], r["n_words"], r["n_removed"]) for r in got} == want


def test_long_repeated_passages_take_few_rows(make_docs):
    rng = random.Random(12)
    shared = sentence(rng, 3_000)
    docs = make_docs([(i, f"{sentence(rng, 30)} {shared} {sentence(rng, 30)}") for i in range(4)])
    bitmap = passages._repeated(docs, 20)
    starts = passages._windows(next(texts.chunks(pa.array([shared]))), bitmap, 20)[0]
    assert 0 < len(starts) < 3_000 / 5
    found = {r["doc_id"]: r["n_removed"] for r in passages.remove_repeated_passages(docs).collect()}
    assert found == {0: 0, 1: 3_000, 2: 3_000, 3: 3_000}


def test_repeated_passages_of_odd_rows(odd_docs):
    cut = passages.remove_repeated_passages(odd_docs.withColumnRenamed("n_chars", "N_words"))
    found = nested(cut.withColumn("text", passages.joined_words(F.col("text"))).collect())
    assert [(found[i][0]["text"], found[i][0]["n_words"]) for i in (1, 2, 3)] == [("", 0)] * 3
    assert found[5][0]["text"] == "tab and vertical line end"
    # the first window stays, all later ones repeat it
    assert (found[7][0]["n_words"], found[7][0]["n_removed"]) == (30_000, 29_999)


def test_rows_without_an_id_or_with_a_shared_one_are_told_apart(spark, make_docs, tmp_path):
    rng = random.Random(10)
    passage, item = sentence(rng, 25), sentence(rng, 20)
    rows = [(i, f"{sentence(rng, 5)} {passage}") for i in (None, None, None, 7, 7)]
    found = passages.remove_repeated_passages(make_docs(rows)).collect()
    assert sorted((r["doc_id"] or 0, r["n_removed"]) for r in found) == [(0, 25)] * 3 + [(7, 0), (7, 25)]
    found = passages.remove_repeated_passages(make_docs(rows[:3])).collect()
    assert sorted(r["n_removed"] for r in found) == [0, 25, 25]

    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    clean = [(i, sentence(rng, 30)) for i in (None, None, 7, 8)]
    docs = make_docs([*clean, (None, item), (7, f"{item} and more")])
    left = stages.drop_benchmark_overlaps(spark, docs, str(tmp_path))
    assert left.columns == docs.columns
    assert Counter((r["doc_id"], r["text"]) for r in left.collect()) == Counter(clean)


def test_text_around_a_repeated_passage_stays_as_it_was(spark, make_docs):
    rng = random.Random(8)
    passage = sentence(rng, 12) + "\n  " + sentence(rng, 12)
    clean = "Title\n\n\tindented  line\r\n" + sentence(rng, 5) + "\n"
    docs = make_docs([(1, passage), (2, clean), (3, f" a\n\n{passage}\n\tb\n"), (4, f"\n{passage} "), (5, passage)])
    found = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(docs).collect()}
    assert found == {1: passage, 2: clean, 3: " a\n\n\n\tb\n", 4: "\n ", 5: ""}
    left = {r["doc_id"]: r["text"] for r in stages.cut_repeated_passages(spark, docs, "").collect()}
    assert left == {i: found[i] for i in (1, 2, 3)}


def test_no_overlap_of_the_least_length_is_missed(spark, make_docs):
    # every way to replace a fifth of the words of short items, and every fifth word of a long one
    rng = random.Random(12)
    items = {n: sentence(rng, n).split() for n in (8, 9, 10, 11, 12, 13, 100)}
    edits = [(n, gone) for n in range(9, 14) for gone in combinations(range(n), n // 5)] + [(100, range(i, 100, 5)) for i in range(5)]
    texts = [" ".join("replaced" if i in gone else w for i, w in enumerate(items[n])) for n, gone in edits]
    benchmark = spark.createDataFrame([(n, " ".join(w)) for n, w in items.items()], "item_id long, text string")
    docs = make_docs([*enumerate(texts), (-1, " ".join(items[8]))])
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_overlaps(docs, benchmark).collect()}
    assert found == {(i, n) for i, (n, _) in enumerate(edits)}


def test_overlaps_survive_replaced_words(spark, make_docs):
    rng = random.Random(9)
    items = [sentence(rng, 30) for _ in range(5)] + [sentence(rng, 10), None, ""]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    edited = items[2].split()
    for i in (6, 13, 21, 27):
        edited[i] = "replaced"
    docs = make_docs([
        (1, sentence(rng, 50) + " " + items[0].upper() + " " + sentence(rng, 20)), (2, " ".join(edited)),
        (3, sentence(rng, 400)), (4, items[5]), (5, None), (6, ""), (7, " ".join(items[3].split()[5:20]))])
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_overlaps(docs, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 2), (4, 5), (7, 3)}
    assert (found[1, 0]["start"], found[1, 0]["length"], found[1, 0]["equal"]) == (50, 30, 30)
    assert (found[2, 2]["length"], found[2, 2]["equal"]) == (30, 26)
    blocks = decontamination.find_overlaps(docs, benchmark, block_words=20)
    assert {(r["doc_id"], r["item_id"]) for r in blocks.collect()} == set(found)


def test_a_shared_opening_costs_no_comparisons(spark, make_docs):
    """Hundreds of items and documents begin alike; only overlaps that go on are found, and all of them."""
    rng = random.Random(11)
    opening = "which of the following statements best describes the main".split()
    items = [opening + [f"i{n}w{j}" for j in range(8)] for n in range(400)]
    texts = [opening + [f"d{n}w{j}" for j in range(30)] for n in range(400)]
    for n in range(0, 400, 4):  # a copy with up to two replaced words
        copy = list(items[n])
        for at in rng.sample(range(len(copy)), n // 4 % 3):
            copy[at] = f"other{n}x{at}"
        texts[n] = ["intro"] * 3 + copy + texts[n][10:]
    benchmark = spark.createDataFrame([(n, " ".join(t)) for n, t in enumerate(items)], "item_id int, text string")
    found = decontamination.find_overlaps(make_docs([(n, " ".join(t)) for n, t in enumerate(texts)]), benchmark)

    def overlaps(text, item, need=13):
        for shift in range(need - len(item), len(text) - need + 1):
            low, high = max(0, -shift), min(len(item), len(text) - shift)
            equal = [text[i + shift] == item[i] for i in range(low, high)]
            if any(100 * sum(equal[i:i + need]) >= 80 * need for i in range(len(equal) - need + 1)):
                return True
        return False

    want = {(n, m) for n, text in enumerate(texts) for m in {n, (n + 1) % 400} if overlaps(text, items[m])}
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) >= 90
    whole = decontamination._Items(list(range(400)), [" ".join(t) for t in items], 13, 80)
    words = np.tile(whole.words[:9], 400)
    assert sum(len(here) for here, _ in whole.hits(words)) == 0
