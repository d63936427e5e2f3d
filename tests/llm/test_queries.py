"""The operators over whole tables with nulls and repeated texts, against plain Python versions."""

import os
import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from tokenizers import Tokenizer

from eventide.llm import queries


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()}


def rows_of(df, texts, columns):
    """The rows by doc_id, one for each document, with the named columns first."""
    assert df.columns[:len(columns)] == columns
    rows = {r["doc_id"]: r for r in df.collect()}
    assert rows.keys() == texts.keys()
    return rows


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_components_equal_those_of_all_linked_pairs(spark, odd, texts, words_of):
    sets, holders = {}, defaultdict(list)
    for doc_id in sorted(texts):
        w = words_of(texts[doc_id], lower=True)
        sets[doc_id] = {tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set())
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    least = {i: i for i in texts}

    def root(i):
        while least[i] != i:
            i = least[i]
        return i

    for b in sorted(texts):
        for a, both in Counter(a for s in sets[b] for a in holders[s] if a < b).items():
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((root(a), root(b)))
                least[high] = low
    rows = rows_of(queries.shingle_components(spark, odd), texts, ["doc_id", "n_shingles", "component_id"])
    assert {i: tuple(r)[1:3] for i, r in rows.items()} == {i: (len(sets[i]), root(i)) for i in texts}


def test_what_stays_without_repeated_windows(spark, odd, texts, words_of):
    seen, want = set(), {}
    for doc_id in sorted(texts):
        words, removed = words_of(texts[doc_id]), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                removed.update(range(i, i + 20))
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in removed)
        want[doc_id] = (doc_id, len(words), len(removed), sha256(kept).hexdigest())
    rows = rows_of(queries.texts_without_repeats(spark, odd), texts, ["doc_id", "n_words", "n_removed", "kept_sha256"])
    assert {i: tuple(r)[:4] for i, r in rows.items()} == want


def test_shards_hold_every_document_once(spark, odd, texts):
    rows = rows_of(queries.document_shards(spark, odd), texts,
                   ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"])
    slots, sizes = defaultdict(list), Counter()
    for doc_id, r in rows.items():
        data = (texts[doc_id] or "").encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(data) + 16, zlib.crc32(data), "bytes", None)
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
    assert set(slots) <= set(range(40)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    # a border can't cut a document
    assert max(sizes.values()) - sum(sizes.values()) / 40 <= max(r["size"] for r in rows.values())


def test_packed_pieces_are_the_tokens_of_the_texts(spark, odd, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    packed = queries.packed_sequences(spark, odd)
    assert packed.columns[:7] == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert pieces.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids, at = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], 0
        found = sorted(pieces[doc_id], key=lambda r: r["piece"])
        for n, r in enumerate(found):
            data = b"".join(i.to_bytes(4, "little") for i in ids[at:at + r["length"]])
            assert (r["piece"], r["start"], r["ids_crc32"]) == (n, at, zlib.crc32(data))
            assert r["length"] == 2048 or n == 0
            at += r["length"]
        assert at == len(ids) and len(found) == -(-len(ids) // 2048)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048


def test_the_longest_rule_that_fits_a_url_decides(spark, odd):
    urls = {r["page_id"]: r["url"] for r in spark.read.parquet(f"{odd}/pages.parquet").select("page_id", "url").collect()}
    judged = queries.page_verdicts(spark, odd)
    assert judged.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    rows = {r["page_id"]: r for r in judged.collect()}
    assert rows.keys() == urls.keys()
    for page_id, url in urls.items():
        parts = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), parts[1]), parts[2]) if parts else ("", "")
        fitting = [(len(h + p), h + p, action) for h, p, action in queries.URL_RULES
                   if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, action = max(fitting, default=(0, None, rows[page_id]["verdict"]))
        assert tuple(rows[page_id])[1:5] == (host, path, rule, action)
        assert action in ("allow", "block")


def test_quality_scores_of_every_document(spark, odd, texts):
    rows = rows_of(queries.quality_scores(spark, odd), texts, ["doc_id", "held_out", "score", "predicted"])
    for doc_id, r in rows.items():
        assert 0 <= r["score"] <= 1
        assert (r["held_out"], r["predicted"]) == (fold(doc_id, 5) == 0, int(r["score"] >= 0.3))
    quality = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{odd}/labels.parquet").collect()}
    judged = [rows[i]["predicted"] == q for i, q in quality.items() if q is not None and i in rows and rows[i]["held_out"] and texts[i]]
    assert sum(judged) >= 0.85 * len(judged)


def test_languages_of_every_document(spark, odd, texts):
    rows = rows_of(queries.document_languages(spark, odd), texts, ["doc_id", "held_out", "lang_pred", "score"])
    langs = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "lang").collect()}
    for doc_id, r in rows.items():
        assert 0 <= r["score"] <= 1 and r["held_out"] == (fold(doc_id, 4) == 2)
        has_letter = any(c.isalpha() for c in texts[doc_id] or "")
        assert r["lang_pred"] in set(langs.values()) - {None} if has_letter else r["lang_pred"] == "und"
    judged = [r["lang_pred"] == langs[i] for i, r in rows.items() if r["held_out"] and langs[i] and texts[i]]
    assert sum(judged) >= 0.95 * len(judged)
