"""Lexical search, token alignment and nearest vectors against direct computation."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierscope.llm import lexical_search, nearest_vectors, token_alignment
from tierscope.llm.encoding import default_tokenizer
from tierscope.llm.tables import read_table


def terms(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def best_documents(texts: dict[int, str | None], items: dict[int, str], most: int) -> list[tuple]:
    """Every document scored for every item, term by term."""
    counts = {d: Counter(terms(t)) for d, t in texts.items()}
    counts = {d: c for d, c in counts.items() if c}
    n_docs, n_terms = len(counts), sum(sum(c.values()) for c in counts.values())
    holders = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items.items():
        scored = []
        for doc, count in counts.items():
            measure = 100 - 50 + (50 * sum(count.values()) * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                        * ((1_000_000_000 * count[t]) // (1000 * count[t] + 20 * measure))
                        for t in set(terms(text)) if count[t])
            if score > 0:
                scored.append((-score, doc))
        found += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:most], 1)]
    return found


def test_search_matches_scoring_all_documents(spark, docs, texts, no_docs, monkeypatch):
    long_one = texts[-1].split()
    wanted = {1: texts[0] + " " + texts[3].upper(), 2: "é ß 日本語", 3: " ".join(long_one[:300]), 4: "A b", 5: "none-such", 6: ""}
    items = spark.createDataFrame([*wanted.items(), (7, None), (2, wanted[2])], "item_id BIGINT, text STRING")
    expected = best_documents(dict(enumerate(texts)), wanted, 5)
    assert sorted(map(tuple, lexical_search.search(docs, items, most=5).collect())) == expected
    monkeypatch.setattr(lexical_search, "TERMS_AT_ONCE", 100)
    monkeypatch.setattr(lexical_search, "SCORES_AT_ONCE", 10)
    assert sorted(map(tuple, lexical_search.search(docs, items, most=5).collect())) == expected
    assert lexical_search.search(no_docs, items).count() == 0
    assert lexical_search.search(docs, items.limit(0)).count() == 0


def test_search_ranks_repeated_documents_and_those_without_an_id(spark):
    docs = spark.createDataFrame([(1, "red fox"), (1, "red fox"), (None, "red fox"), (2**60 + 1, "red hen"), (3, "owl")],
                                 "doc_id BIGINT, text STRING")
    items = spark.createDataFrame([(None, "fox"), (9, "hen!")], "item_id BIGINT, text STRING")
    rows = [(r.item_id, r["rank"], r.doc_id) for r in lexical_search.search(docs, items).collect()]
    assert sorted(rows, key=str) == sorted([(None, 1, None), (None, 2, 1), (None, 3, 1), (9, 1, 2**60 + 1)], key=str)


@pytest.fixture(scope="module")
def tokens():
    """Ids and bytes of the tokens of both tokenizers for a whole text."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(default_tokenizer())
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=token_alignment.default_pieces())
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in seen)}

    def of(text: str) -> tuple[list, list]:
        a = [(i, bytes(letters[x] for x in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:-1], 16)]) if second.is_byte(i)
              else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        return a, b

    return of


def whole_text_alignment(text: str | None, tokens) -> tuple[list, Counter]:
    """Groups of ids, cut where tokens of both sides end, and the links of the text with their times."""
    a, b = tokens(text) if text else ([], [])
    if not text or not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return [], Counter()
    ends = sorted(set(accumulate(len(x) for _, x in a)) & set(accumulate(len(x) for _, x in b)))
    groups = []
    for side in (a, b):
        cut, at = defaultdict(list), 0
        for i, token in side:
            at += len(token)
            cut[next(e for e in ends if e >= at)].append(i)
        groups.append([cut[e] for e in ends])
    groups = list(zip(*groups))
    return groups, Counter((i, j) for x, y in groups for i in x for j in y)


def test_alignment_matches_whole_texts(spark, texts, tokens, no_docs, monkeypatch):
    odd = ["a▁b", "<s> <|endoftext|> x", " two  spaces ", "tab\tand\n\nlines \n x", "=" * 300, "\U0001f600 café naïve", " ", "a\x00b",
           "1234567 89.5%", "it's the end"]
    all_texts = [*texts[:-1], *odd]
    docs = spark.createDataFrame(list(enumerate(all_texts)), "doc_id BIGINT, text STRING").repartition(3)
    whole = [whole_text_alignment(t, tokens) for t in all_texts]
    holders = Counter(link for _, links in whole for link in links)
    most = defaultdict(int)
    for (i, _), n in holders.items():
        most[i] = max(most[i], n)
    expected = []
    for doc, (groups, links) in enumerate(whole):
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        expected.append((doc, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
                         hashlib.sha256(text.encode()).hexdigest() if groups else "",
                         sum(n for k, n in links.items() if holders[k] == most[k[0]]),
                         sum(n * holders[k] for k, n in links.items())))
    monkeypatch.setattr(token_alignment, "LINKS_AT_ONCE", 400)
    assert sorted(map(tuple, token_alignment.align_documents(docs).collect())) == expected
    assert token_alignment.align_documents(no_docs).count() == 0


def test_nearest_vectors_find_nine_in_ten(spark, data_dir):
    vectors = read_table(spark, os.path.join(data_dir, "sf0.1"), "embeddings")
    queries = vectors.where(F.col("vec_id") % 20 == 0)
    rows = vectors.orderBy("vec_id").collect()
    ids, units = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], np.float64)
    units /= np.linalg.norm(units, axis=1)[:, None]
    scores = units @ units.T
    np.fill_diagonal(scores, -2)
    found, hits = defaultdict(list), 0
    for r in nearest_vectors.nearest_vectors(vectors, queries).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r)
    for at in np.flatnonzero(ids % 20 == 0):
        own = found.pop(ids[at])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r.score for r in own] == pytest.approx([scores[at][np.searchsorted(ids, r.vec_id)] for r in own], abs=1e-12)
        hits += len({r.vec_id for r in own} & set(ids[np.argsort(-scores[at])[:5]]))
    assert not found and hits >= 0.9 * 5 * (ids % 20 == 0).sum()


def test_nearest_vectors_of_odd_rows(spark, monkeypatch):
    rows = [(0, [1.0, 0.0, 0.0]), (1, [2.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0]), (2, [1.0, 0.0, 0.0]), (3, [0.0, 1.0, 0.0]),
            (4, None), (5, []), (6, [0.0, 0.0, 0.0]), (7, [1.0, None, 0.0]), (8, [float("nan"), 1.0, 0.0]), (None, [1.0, 0.0, 0.0]),
            (9, [float("inf"), 1.0, 0.0]), (10, [1.0, 0.0]), (11, [1e300, 1e300, 0.0]), *[(i, [1.0, 0.0, 0.0]) for i in range(20, 60)]]
    vectors = spark.createDataFrame(rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    monkeypatch.setattr(nearest_vectors, "BLOCK", 8)
    found = nearest_vectors.nearest_vectors(vectors, vectors.where("vec_id < 20")).orderBy("query_id", "rank").collect()
    by_query = defaultdict(list)
    for r in found:
        by_query[r.query_id].append(r.vec_id)
    assert by_query == {0: [1, 2, 20, 21, 22], 1: [0, 2, 20, 21, 22], 2: [0, 1, 20, 21, 22], 3: [11, 0, 1, 2, 20],
                        11: [0, 1, 2, 3, 20]}
    assert nearest_vectors.nearest_vectors(vectors.limit(0), vectors).count() == 0
    assert nearest_vectors.nearest_vectors(vectors, vectors, rotations=2, probes=200).where("rank = 1").count() == 45
