"""Aligned tokens equal a plain version that walks both tokenizations side by side."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from eventide.llm.perfect_hash import PerfectHash
from eventide.llm.queries import piece_model, vocabulary
from eventide.llm.token_alignment import align_documents


def byte_of_character():
    """Byte-level vocabularies write printable bytes as themselves and the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    table = {chr(b): b for b in printable}
    table |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    return table


@pytest.fixture(scope="module")
def plain_tokens():
    a = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=piece_model())
    table = byte_of_character()

    def tokens(text):
        found_a = [(i, bytes(table[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
        found_b = []
        for i in b.encode(text):
            name = b.id_to_piece(i)
            found_b.append((i, bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()))
        whole = (" " + text).encode()
        if not text or any(b"".join(t for _, t in found) != whole for found in (found_a, found_b)):
            return [], []
        return found_a, found_b
    return tokens


def groups_of(a, b):
    groups, i, j, end_a, end_b = [], 0, 0, 0, 0
    left, right = [], []
    while i < len(a) or j < len(b):
        if end_a <= end_b and i < len(a):
            end_a += len(a[i][1])
            left.append(a[i][0])
            i += 1
        else:
            end_b += len(b[j][1])
            right.append(b[j][0])
            j += 1
        if end_a == end_b:
            groups.append((left, right))
            left, right = [], []
    return groups


@pytest.mark.parametrize("block_pairs", [4_000_000, 100])
def test_alignment_equals_a_walk_over_both(make_docs, odd_docs, plain_tokens, block_pairs):
    texts = ["The quick brown fox, unbelievably, jumped.", "Über 1234 naïve façades ▁ here", "a\n\n  b\tc", " lead", "　wide"]
    docs = odd_docs.union(make_docs(list(enumerate(texts * 2, 50))))
    rows = [(r["doc_id"], groups_of(*plain_tokens(r["text"] or ""))) for r in docs.collect()]
    count = Counter((a[-1], b[-1]) for _, groups in rows for a, b in groups)
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    want = []
    for i, groups in rows:
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        want.append((i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
                     sum(count[p] == best[p[1]] for p in links), sum(count[p] for p in links), text))
    got = align_documents(docs, vocabulary(), piece_model(), block_pairs)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_perfect_hash_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(2).integers(0, 1 << 62, 20_000))
    table = PerfectHash(keys)
    slots, known = table.find(keys)
    assert known.all() and sorted(slots) == list(range(len(keys)))
    assert not table.find(keys + 1)[1][~np.isin(keys + 1, keys)].any()
    assert not PerfectHash(keys[:0]).find(keys)[1].any()


def test_empty_table_aligns_nothing(no_docs):
    assert align_documents(no_docs, vocabulary(), piece_model()).count() == 0
