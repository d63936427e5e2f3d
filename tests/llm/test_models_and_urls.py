"""Learnt models by held-out accuracy, URL rules by cases, and the pipeline's stages."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import components, language_id, quality_classifier, stages, url_filters
from test_text_operators import related_texts, sentence

SYLLABLES = {"aa": "ba be bi bo bu", "bb": "kra kre kri kro kru", "cc": "shó shé shí shá shú"}


def texts(rng, lang, n):
    parts = SYLLABLES[lang].split()
    return " ".join("".join(rng.choice(parts) for _ in range(rng.randrange(1, 4))) for _ in range(n))


def test_language_model_on_held_out_texts(spark, odd_docs):
    rng = random.Random(1)
    rows = [(i, texts(rng, lang, rng.randrange(3, 40)), lang) for i in range(400) for lang in [rng.choice("abc") * 2]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit(docs.where("doc_id < 300"))
    judged = language_id.predict(docs.where("doc_id >= 300"), model)
    assert judged.where("lang = lang_pred").count() >= 98
    odd = {r["doc_id"]: r for r in language_id.predict(odd_docs, model).collect()}
    assert [(odd[i]["lang_pred"], odd[i]["score"], odd[i]["accepted"]) for i in (1, 2, 3, 10)] == [("und", 0.0, False)] * 4
    assert all(0 <= r["score"] <= 1 for r in odd.values())
    nothing = language_id.fit(docs.limit(0))
    assert {r["lang_pred"] for r in language_id.predict(docs, nothing).collect()} == {"und"}


def test_quality_model_on_held_out_texts(spark, odd_docs):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        good = rng.random() < 0.7
        words = sentence(rng, rng.randrange(5, 60))
        rows.append((i, words if good else words.replace(" ", "%% "), int(good)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = quality_classifier.fit(docs.where("doc_id < 300"))
    judged = quality_classifier.score(docs.where("doc_id >= 300"), model)
    assert judged.where("(score >= 0.5) = (label = 1)").count() >= 98
    assert all(0 <= r["score"] <= 1 for r in quality_classifier.score(odd_docs, model).collect())
    half = quality_classifier.score(odd_docs, quality_classifier.fit(docs.limit(0)))
    assert {r["score"] for r in half.collect()} == {0.5}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 5), (300, 301), (301, 300)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {300: 300, 301: 300}


def test_rules_and_aliases(spark):
    urls = {
        1: "https://News.Example.com/a?b", 2: "http://shop.test", 3: "http://x.shop.test/", 4: "http://x.shop.test/ok/1#f",
        5: "http://mirror.org/1", 6: "http://mirror.org/2", 7: "http://both.org/", 8: None, 9: "no scheme", 10: "http://myshop.test/",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    links = spark.createDataFrame([
        (urls[5], "http://hop.org/"), ("http://hop.org/", urls[3]), (urls[7], urls[3]), (urls[7], "http://shop.test/ok/"),
        (urls[6], None)], "source string, target string")
    rules = spark.createDataFrame([("shop.test", "/", "block"), ("shop.test", "/ok/", "allow")], "host string, path string, action string")

    def judge(links):
        return {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filters.judge_urls(pages, links, rules).collect()}

    found = judge(links.where("target != 'http://shop.test/ok/'"))
    assert found[1] == ("news.example.com", "/a", None, "allow")
    assert found[2] == ("shop.test", "", None, "allow")
    assert found[3] == ("x.shop.test", "/", "shop.test/", "block")
    assert found[4] == ("x.shop.test", "/ok/1", "shop.test/ok/", "allow")
    assert [found[i][3] for i in (5, 6, 7)] == ["block", "allow", "block"]
    assert found[8] == ("", "", None, "allow") == found[9]
    assert found[10][2] is None
    # an allowed member clears the pages of its component that no rule names
    found = judge(links)
    assert [found[i][3] for i in (3, 5, 7)] == ["block", "allow", "allow"]


def test_links_stated_by_pages(spark):
    # made-up markup
    html = ('<link href="http://a.test/1" rel="canonical"><link rel=stylesheet href="http://a.test/s">'
            '<META http-equiv="Refresh" content="0; url=http://a.test/2">')
    pages = spark.createDataFrame([("http://a.test/0", html), ("http://a.test/9", None)], "url string, html string")
    assert sorted(r["target"] for r in url_filters.page_links(pages).collect()) == ["http://a.test/1", "http://a.test/2"]


def test_stages_keep_clean_documents_and_columns(spark, make_docs, odd_docs, scratch_dir):
    rng = random.Random(8)
    clean = [(i, sentence(rng, 60)) for i in range(1000, 1100)]
    item = sentence(rng, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = make_docs(clean + [(2000 + i, t) for i, t in related_texts()] + [(3000, sentence(rng, 20) + " " + item), (3001, "1 2 3")])
    result, left = docs.union(odd_docs), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, result, scratch_dir)
        assert result.schema.names == docs.schema.names
        result.write.parquet(f"{scratch_dir}/{name}")
        result = spark.read.parquet(f"{scratch_dir}/{name}")
        left[name] = {r["doc_id"] for r in result.select("doc_id").collect()}
        assert left[name] >= {i for i, _ in clean}
    assert 3001 not in left["language ID"] and 3000 in left["repeated passages"]
    assert 3000 not in left["benchmark decontamination"]
    assert corpus_pipeline.STAGES[-1][1](spark, result, scratch_dir).select("doc_id").distinct().count() == result.select("doc_id").distinct().count()


def test_one_document_of_each_group_stays(spark, make_docs, odd_docs):
    docs = make_docs([(5, "the same text of seven words here")] * 2 + [(3, "the same text of seven words here"), (1, None), (2, None)])
    assert sorted(r["doc_id"] for r in stages.keep_one_of_each_group(spark, docs, "").collect()) == [1, 2, 3]
    kept = stages.keep_one_of_each_group(spark, odd_docs, "")
    assert kept.count() == odd_docs.count() - 1  # one of the two equal rows goes


def test_stages_leave_columns_with_the_operators_names_alone(spark, make_docs, tmp_path):
    spark.createDataFrame([(1, "words that no document has at all in this place here")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make_docs([(i, f"plain words of document {i} tell about number {i * i} and the things around it") for i in range(40)])
    taken = ["score", "accepted", "lang_pred", "n_words", "n_removed", "text_key", "start", "item_id", "component_id"]
    docs = docs.select("*", *[F.lit(-7 - n).alias(c) for n, c in enumerate(taken)])
    for stage in (stages.keep_known_languages, stages.keep_one_of_each_group, stages.cut_repeated_passages, stages.drop_benchmark_overlaps):
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert len(rows) > 30 and all([r[c] for c in taken] == list(range(-7, -7 - len(taken), -1)) for r in rows)


def test_aliases_share_a_verdict_and_others_do_not(spark):
    """Equals a plain union of URLs that have one canonical form."""
    variants = ["http://{}", "https://{}/", "https://{}?utm_source=feed", "https://{}.html#top", "https://{}?page=2&ref=x", "http://{}?page=2"]
    urls = [v.format(f"{host}/{lang}/{n}") for host in ("a.example.com", "Example.org") for lang in ("de", "es") for n in range(3) for v in variants]
    urls += [None, "no scheme", "", "https://example.net", "https://big.example.com/x/"] + [f"https://big.example.com/x?utm_source={i}" for i in range(500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame([("example.com", "/de/1", "block"), ("org", "/es/2/", "block"), ("big.example.com", "/x/", "block")],
                                  "host string, path string, action string")
    found = url_filters.judge_urls(pages, url_filters.alias_links(pages), rules).collect()

    def form(url):
        rest, _, query = url.split("://", 1)[1].split("#")[0].partition("?")
        told = [q for q in query.split("&") if q and not q.startswith(("utm_", "ref="))]
        host, slash, path = rest.partition("/")
        return host.lower() + slash + path.removesuffix(".html").removesuffix("/") + "?" + "&".join(told)

    groups = {}
    for r in found:
        if "://" in (urls[r["page_id"]] or ""):
            groups.setdefault(form(urls[r["page_id"]]), []).append(r)
    assert len(found) == len(urls) and max(map(len, groups.values())) == 501
    for rows in groups.values():
        decided = [r["verdict"] for r in rows if r["rule"]]
        for r in rows:
            assert r["verdict"] == (r["verdict"] if r["rule"] else "block" if "block" in decided and "allow" not in decided else "allow")
    assert any(r["verdict"] == "block" and r["rule"] is None for r in found)
