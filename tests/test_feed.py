from __future__ import annotations

import json
import os

from eventide.plans import feed
from eventide.sources.json_arrays import read_json_arrays
from eventide.sources.schemas import CATALOGUE_FIELDS, PRODUCT_FEED, PRODUCTS
from oracle import multiset

# Feed lines made up for the test, with odd shapes and broken documents.
LINES = [
    '{"name": "Ridge Red", "type": "wine", "price": 12, "vintage": 2019, "grape": ["syrah", null], '
    '"rating": {"sommelier": 4, "users": [3, 5]}, "available": true, "extra": {"x": 1}}',
    '{"name": "Hop Field", "price": "4.50", "available": "yes", "tags": ["ipa", 7], "abv": 5.5}',
    '{"name": 42, "country": null, "vintage": 2001.5, "age": 9223372036854775808, "category_id": 7}',
    '{"name": "Cut Off", "price": 3.1',
    '[1, 2, 3]',
    '"just text"',
    'null',
    '{"name": "Tail"} trailing words',
    '  {"name": "Spaced é", "rating": {"users": [1, "x"]}, "available": false}  ',
    '{}',
    '{"name": "a"}{"name": "b"}',
    '{"name": "a"} x }',
    '{"name": "first", "price": 1, "name": "last"}',
    '{"price": "NaN", "volume": "Infinity", "rating": {"sommelier": "NaN", "users": [1]}}',
]

STRINGS = ["name", "type", "country", "region"]
DOUBLES = ["price", "volume", "abv"]
LONGS = ["vintage", "age", "category_id"]
STRING_LISTS = ["grape", "tags"]


def expected_row(doc: dict) -> dict:
    """Strict typing of one parsed document, written as plain Python."""
    def number(v):
        return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None

    def integer(v):
        ok = isinstance(v, int) and not isinstance(v, bool) and -2 ** 63 <= v < 2 ** 63
        return v if ok else None

    out = {}
    for k in STRINGS:
        out[k] = doc.get(k) if isinstance(doc.get(k), str) else None
    for k in DOUBLES:
        out[k] = number(doc.get(k))
    for k in LONGS:
        out[k] = integer(doc.get(k))
    out["available"] = doc.get("available") if isinstance(doc.get("available"), bool) else None
    for k in STRING_LISTS:
        v = doc.get(k)
        out[k] = v if isinstance(v, list) and all(x is None or isinstance(x, str) for x in v) else None
    rating = doc.get("rating")
    if isinstance(rating, dict):
        users = rating.get("users")
        users_ok = isinstance(users, list) and all(x is None or integer(x) is not None for x in users)
        out["rating"] = (number(rating.get("sommelier")), users if users_ok else None)
    else:
        out["rating"] = None
    return out


def load(spark):
    rows = [(i, "feed-a.jsonl", text) for i, text in enumerate(LINES)]
    return feed.load_feed(spark.createDataFrame(rows, PRODUCT_FEED))


def test_typed_loading_matches_a_strict_parser(spark):
    documents, quarantine = load(spark)
    expected = {}
    for i, text in enumerate(LINES):
        try:
            doc = json.loads(text)
        except ValueError:
            continue
        if isinstance(doc, dict):
            expected[i] = expected_row(doc)
    got = {}
    for r in documents.collect():
        d = r.asDict(recursive=True)
        d["rating"] = None if d["rating"] is None else (d["rating"]["sommelier"], d["rating"]["users"])
        got[d.pop("line_id")] = {k: d[k] for k in expected_row({})}
    assert got == expected
    assert sorted(r["line_id"] for r in quarantine.collect()) == [3, 4, 5, 6, 7, 10, 11]
    assert {r["text"] for r in quarantine.collect()} >= {'null', '[1, 2, 3]'}


def test_defaults_and_numbering(spark):
    rows = [(10, "b.jsonl", '{"name": "x"}'), (3, "b.jsonl", '{"available": null}'),
            (7, "a.jsonl", '{"available": false}'), (1, "c.jsonl", "{broken"),
            (2, "a.jsonl", '{"available": "true"}')]
    lines = spark.createDataFrame(rows, PRODUCT_FEED)
    defaults = {r["line_id"]: (r["available"], r["was_absent"]) for r in feed.feed_defaults(lines).collect()}
    assert defaults == {10: (True, True), 3: (None, False), 7: (False, False), 2: (None, False)}
    numbers = {r["line_id"]: r["product_no"] for r in feed.number_documents(lines, start=1).collect()}
    assert numbers == {2: 1, 7: 2, 3: 3, 10: 4}


def test_reload_twice_gives_the_same_catalogue(spark, scratch_dir):
    rows = [(i, "feed-a.jsonl", text) for i, text in enumerate(LINES)]
    lines = spark.createDataFrame(rows, PRODUCT_FEED)
    first = sorted(map(str, feed.reload_catalogue(spark, lines, f"{scratch_dir}/c", f"{scratch_dir}/q").collect()))
    again = sorted(map(str, feed.reload_catalogue(spark, lines, f"{scratch_dir}/c", f"{scratch_dir}/q").collect()))
    assert first == again and len(first) == 7


def as_objects(lines):
    for text in lines:
        try:
            if isinstance(json.loads(text), dict):
                yield text
        except ValueError:
            pass


def test_array_files_load_like_lines(spark, scratch_dir):
    objects = list(as_objects(LINES))
    elements = [*objects, '"{\\"name\\": \\"quoted\\"}"', "null", "[{}]", objects[0]]
    files = {"a": "[" + ",\n  ".join(elements) + "]\n", "b": "[]", "c": '{"name": "no array"}', "d": "[{}] [{}]", "e": "", "12": "[{}]"}
    for name, text in files.items():
        os.makedirs(f"{scratch_dir}/in/feed_file={name}")
        with open(f"{scratch_dir}/in/feed_file={name}/part.json", "w") as file:
            file.write(text)
    for _ in range(2):  # a rerun replaces the contents
        loaded = feed.load_catalogue_files(spark, f"{scratch_dir}/in", scratch_dir).cache()
    assert sorted((r["feed_file"], r["position"]) for r in loaded.collect()) == \
        [("12", 1)] + [("a", i + 1) for i in [*range(len(objects)), len(elements) - 1]]
    lines = spark.createDataFrame([(i + 1, "a", t) for i, t in enumerate(objects)], PRODUCT_FEED)
    same = loaded.where(f"feed_file = 'a' and position <= {len(objects)}")
    assert multiset(same.select(*CATALOGUE_FIELDS.names)) == multiset(feed.load_feed(lines)[0].select(*CATALOGUE_FIELDS.names))
    rejected = read_json_arrays(spark, f"{scratch_dir}/in", ["feed_file"])[1]
    n = len(objects)
    assert {(r["feed_file"], r["position"], r["text"]) for r in rejected.collect()} == {
        ("a", n + 1, '{"name": "quoted"}'), ("a", n + 2, None), ("a", n + 3, "[{}]"), ("c", None, files["c"]),
        ("d", None, files["d"])}  # the empty file has nothing to keep


def test_one_array_file_is_read_by_many_tasks(spark, scratch_dir):
    # documents made up for the test, with brackets, commas, quotes and backslashes in their texts
    traps = ['plain', '}, {', '"],[', 'a\\', '\\"}', '[[', 'é}]', '']
    docs = [{"name": f"{i} {traps[i % len(traps)]}", "tags": traps[:i % 9], "rating": {"users": [i]}} for i in range(3000)]
    elements = [json.dumps(d, ensure_ascii=False) for d in docs]
    files = {"whole": "[" + ",".join(elements) + "]", "open": "[" + ",".join(elements), "more": "[" + ",".join(elements) + "]}",
             "numbers": json.dumps([1, [2, {"name": "inner"}], {"name": "outer"}, "x, y"])}
    for name, text in files.items():
        os.makedirs(f"{scratch_dir}/in/feed_file={name}")
        with open(f"{scratch_dir}/in/feed_file={name}/part.json", "w") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        assert spark.read.text(f"{scratch_dir}/in/feed_file=whole", lineSep="}").rdd.getNumPartitions() > 10
        documents, rejected = read_json_arrays(spark, f"{scratch_dir}/in", ["feed_file"])
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = sorted((r["feed_file"], r["position"], r["name"], r["tags"]) for r in documents.where("feed_file != 'numbers'").collect())
    assert rows == [("whole", i + 1, d["name"], d["tags"]) for i, d in enumerate(docs)]
    assert [(r["position"], r["name"]) for r in documents.where("feed_file = 'numbers'").collect()] == [(3, "outer")]
    found = {}
    for r in sorted(rejected.collect(), key=lambda r: (r["feed_file"], r["position"] or 0, r["chunk"] or 0)):
        found.setdefault(r["feed_file"], []).append(r["text"])
    assert "".join(found["open"]) == files["open"] and "".join(found["more"]) == files["more"]
    assert found["numbers"] == ["1", '[2,{"name":"inner"}]', "x, y"]


def test_merge_replaces_the_first_product_of_a_name(spark):
    blank = {name: None for name in PRODUCTS.names}
    stored = [blank | {"product_id": p, "name": n, "price": 1.0} for p, n in
              [("a2", "Ale"), ("a1", "Ale"), ("b", "Brew"), ("c", None), ("d", "brew")]]
    products = spark.createDataFrame(stored, PRODUCTS)
    lines = [(1, "f2", '{"name": "Ale", "price": 3}'), (9, "f1", '{"name": "Ale", "price": 2}'),
             (4, "f1", '{"name": "New", "age": 5}'), (5, "f1", '{"name": "New", "age": 6}'), (6, "f1", '{"price": 7}')]
    documents = feed.load_feed(spark.createDataFrame(lines, PRODUCT_FEED))[0]
    merged = feed.merge_documents(products, documents)
    rows = {r["product_id"]: (r["line_id"], r["name"], r["price"], r["age"]) for r in merged.where("not is_new").collect()}
    assert rows == {"a1": (1, "Ale", 3.0, None), "a2": (None, "Ale", 1.0, None), "b": (None, "Brew", 1.0, None),
                    "c": (None, None, 1.0, None), "d": (None, "brew", 1.0, None)}
    assert [(r["line_id"], r["name"], r["age"]) for r in merged.where("is_new").collect()] == [(5, "New", 6)]
    again = feed.merge_documents(merged.select(*PRODUCTS.names), documents)
    assert multiset(again.select(*PRODUCTS.names)) == multiset(merged.select(*PRODUCTS.names))
