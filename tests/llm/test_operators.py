"""Each corpus operator against a direct computation on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierscope.llm import (classifier, fingerprints, mixing, near_duplicates, packing, page_text, quality_rules,
                           secrets, token_counts, token_files)
from tierscope.llm.components import components
from tierscope.llm.encoding import default_tokenizer


@pytest.fixture(scope="session")
def encoded(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer())
    tokenizer.encode_special_tokens = True
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_fingerprints_of_edited_texts(docs, texts, no_docs):
    rows = {r.doc_id: r for r in fingerprints.edit_stability(docs, samples=32).collect()}
    whole = [t or "" for t in texts]
    assert sorted(rows) == list(range(len(texts)))
    for i, text in enumerate(whole):
        third = len(text) // 3
        edited = text[:len(text) - third] + whole[i - 1][:third]
        assert rows[i].n_chars == len(text)
        assert rows[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
    by_text = {}
    assert all(by_text.setdefault(t, rows[i].fingerprint) == rows[i].fingerprint for i, t in enumerate(whole))
    assert fingerprints.edit_stability(no_docs).count() == 0


def test_fingerprint_likeness_estimates_weighted_jaccard(spark):
    left, right = "a a a b b c d e f", "a b b b c c g h"
    rows = fingerprints.fingerprints(spark.createDataFrame([(1, left), (2, right)], "k INT, text STRING"), ["k"],
                                     samples=60).orderBy("k").collect()
    a, b = Counter(left.split()), Counter(right.split())
    same = np.mean([x == y for x, y in zip(rows[0].samples, rows[1].samples)])
    assert same == pytest.approx(sum((a & b).values()) / sum((a | b).values()), abs=0.2)


def test_fingerprint_likeness_has_no_bias_for_many_distinct_words(spark):
    # Every word of the first text of a pair occurs twice, every second one of them only once in the other text.
    def text(words: str, halved: bool) -> str:
        return f"concat_ws(' ', flatten(transform(sequence(1, {words}), i -> array_repeat(concat(k, '-', i), " + (
            "1 + i % 2)))) AS right" if halved else "2)))) AS left")

    pairs = spark.range(100).selectExpr("CAST(id AS STRING) AS k").selectExpr("k", text("3000", False), text("3000", True))
    texts = pairs.selectExpr("k", "posexplode(array(left, right)) AS (side, text)")
    prints = fingerprints.fingerprints(texts, ["k", "side"]).groupBy("k").pivot("side", [0, 1]).agg(F.first("samples"))
    near = prints.agg(F.avg(fingerprints.likeness(F.col("0"), F.col("1")))).first()[0]
    assert near == pytest.approx(0.75, abs=4 * math.sqrt(0.75 * 0.25 / (100 * fingerprints.SAMPLES)))


def test_filter_keeps_all_wanted_texts_and_few_others(spark):
    rows = spark.range(20_000).select("id", F.xxhash64("id").alias("node"))
    kept = {r.id for r in near_duplicates.possibly_among(rows, rows.where("id % 10 = 0")).collect()}
    assert kept >= set(range(0, 20_000, 10)) and len(kept) < 2_010


def test_near_duplicates_match_all_pairs(docs, texts, no_docs):
    def grams(text: str) -> set:
        words = text.split()
        n = min(5, len(words))
        return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else {text}

    sets = [grams(t or "") for t in texts]
    root, links = list(range(len(texts))), Counter()
    for i, a in enumerate(sets):
        for j in range(i):
            if len(a & sets[j]) >= 0.8 * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == {i: (root[i], links[i]) for i in range(len(texts))}
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(root)
    assert near_duplicates.near_duplicates(no_docs).count() == 0


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    base = [f"w{i}" for i in range(200)]
    texts = [" ".join([*base[:i], "new", *base[i + 1:]]) for i in range(0, 90, 3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert {(r.class_id, r.n_links) for r in rows} == {(0, len(texts) - 1)}


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a BIGINT, b BIGINT")
    found = {r.node: r.root for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_quality_counts_match_direct_ones(docs, texts, no_docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    rows = quality_rules.judge_documents(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        words, lines = word.findall(text), [x for x in text.split("\n") if word.search(x)]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)),
            len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
        assert not (r.base_failed and r.kept)
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_quality_verdicts_do_not_depend_on_corpus_size(spark):
    # Made-up numbers of texts for each pattern of votes: most are clean, some have one defect.
    counts = [([0, 0, 0, 0, 0, 0, 1, 1], 820), ([-1, 0, 0, 0, 0, 0, 1, -1], 34), ([0, -1, -1, -1, 0, 0, 0, 0], 21),
              ([0, 0, 0, 0, -1, 0, 1, 1], 10), ([0, -1, 0, 0, 0, 0, -1, 1], 7)]
    patterns = spark.createDataFrame(counts, "votes ARRAY<INT>, n INT")
    for times in (1, 10, 1000):
        voted = patterns.select("votes", F.explode(F.sequence(F.lit(1), F.col("n") * times))).select("votes")
        good = quality_rules.posterior(quality_rules.estimate_accuracies(voted)) >= 0.5
        assert [r.good for r in patterns.orderBy(F.desc("n")).select(good.alias("good")).collect()] == [
            True, False, False, True, False], times


def test_quality_votes_are_weighed_not_all_required(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    judged = quality_rules.judge_documents(docs).where("not base_failed").join(labels, "doc_id", "left")
    votes = quality_rules.with_votes(quality_rules.text_traits(docs)).select(
        "doc_id", F.array_contains("votes", -1).alias("objected"))
    counts = judged.join(votes, "doc_id").agg(
        F.count_if(F.expr("kept and objected")), F.count_if(F.expr("not kept and quality = 1")),
        F.count_if(F.expr("not kept and quality = 0")) / F.count_if(F.expr("quality = 0"))).first()
    assert counts[0] > 0 and counts[1] == 0 and counts[2] > 0.98


def test_classifier_on_held_out_labels(spark, data_dir, docs, no_docs):
    source = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.01", "labels.parquet"))
    rows = classifier.classify_documents(source, labels).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in rows]) >= 0.93
    odd = classifier.classify_documents(docs, labels.limit(0)).collect()
    assert len(odd) == docs.count() and all(r.score == 0.5 for r in odd)
    assert classifier.classify_documents(no_docs, labels).count() == 0


def test_pairwise_terms_equal_the_explicit_sum():
    rng = np.random.default_rng(1)
    machine = classifier.FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    index, value = np.array([1, 4, 7]), np.array([0.5, 2.0, -1.0])
    pairs = sum(machine.factors[index[i]] @ machine.factors[index[j]] * value[i] * value[j]
                for i in range(3) for j in range(i))
    raw, _ = machine.raw(index, value, np.array([0]))
    assert raw[0] == pytest.approx(0.3 + machine.weights[index] @ value + pairs)


def test_mix_shows_every_document_and_meets_budgets(docs, texts, no_docs):
    mixed = mixing.mix(docs, most_repeats=3.0)
    assert mixed.columns == [*docs.columns, "mix_pass", "mix_position"]
    shown = Counter(r.doc_id for r in mixed.collect())
    assert set(shown) == set(range(len(texts))) and max(shown.values()) <= 4
    tokens = {"a": 900, "b": 90, None: 10}
    exponent = mixing.find_exponent(tokens, target_entropy=0.8)
    assert mixing.entropy(mixing.temperature_weights(tokens, exponent)) == pytest.approx(0.8, abs=1e-6)
    exponent = mixing.find_exponent(tokens, most_repeats=5.0)
    assert max(mixing.repeats(tokens, mixing.temperature_weights(tokens, exponent), None).values()) == pytest.approx(5.0)
    assert mixing.mix(no_docs).count() == 0


def test_secret_scans_remember_blobs(spark, scratch):
    # Made-up credentials.
    key, digest = "AKIA" + "Q7" * 8, "0123456789abcdef" * 2
    rows = [(1, f'password = "hunter22" {key}'), (2, f"token: {digest} pass"), (3, None),
            (4, f'password = "hunter22" {key}'), (5, "token=token: abcdef1 AKIA12")]
    docs = spark.createDataFrame(rows, "doc_id BIGINT, text STRING").withColumn("n_chars", F.length("text").cast("long"))
    ledger = f"{scratch}/ledger"
    found = {r.doc_id: r for r in secrets.scan(docs, ledger).collect()}
    assert found[1].spans == found[4].spans == "assign:0:20,access:22:42"
    assert found[2].spans == "assign:0:39,hex:7:39" and found[3].spans == found[5].spans == ""
    assert found[5].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert spark.read.parquet(ledger).count() == 4
    more = docs.unionByName(spark.createDataFrame([(6, "secret: 123456", 14)], docs.schema))
    assert secrets.scan(more, ledger).count() == 6 and spark.read.parquet(ledger).count() == 5
    clean = {r.doc_id: r.text for r in secrets.without_secrets(docs).collect()}
    assert clean[1] == '[assign]" [access]' and clean[3] is None and clean[5] == rows[4][1]


def test_token_counts_equal_the_library(docs, texts, no_docs):
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.read_vocabulary(token_counts.default_vocabulary())
    library = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    for r in token_counts.with_token_counts(docs).collect():
        assert r.n_tokens == len(library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids)
    assert token_counts.with_token_counts(no_docs).count() == 0


def test_token_files_round_trip(spark, docs, encoded, no_docs, scratch):
    files = token_files.write_tokens(docs, scratch)
    rows, start = {r.doc_id: r for r in token_files.read_tokens(files).collect()}, 0
    for i, ids in enumerate(encoded):
        ids = [*ids, token_files.END_ID]
        assert (rows[i].start, rows[i].n_tokens, rows[i].ids_crc32) == (start, len(ids), crc(ids))
        start += len(ids)
    some = [dict(token_files.read_file(f.path, {3, 31})) for f in files.collect()]
    assert {k: np.frombuffer(v, "<u4").tolist() for part in some for k, v in part.items()} == {
        i: [*encoded[i], token_files.END_ID] for i in (3, 31)}
    assert token_files.store_and_read_tokens(no_docs).count() == 0


def test_damaged_token_files_are_noticed(scratch):
    path = f"{scratch}/tokens.zst"
    token_files.write_file(path, [(1, b"abcd" * 50), (None, b"")])
    assert list(token_files.read_file(path)) == [(1, b"abcd" * 50), (None, b"")]
    data = bytearray(open(path, "rb").read())
    data[12] ^= 1
    open(path, "wb").write(bytes(data))
    with pytest.raises(Exception):
        list(token_files.read_file(path))


def best_fit(lengths: list[int], capacity: int) -> int:
    """Sequences that best-fit-decreasing needs."""
    room: list[int] = []
    for length in sorted(lengths, reverse=True):
        fits = [i for i, left in enumerate(room) if left >= length]
        if fits:
            room[min(fits, key=room.__getitem__)] -= length
        else:
            room.append(capacity - length)
    return len(room)


def test_packing_places_every_piece_once(docs, encoded, no_docs):
    rows = packing.pack_documents(docs, capacity=256).collect()
    want = {}
    for i, ids in enumerate(encoded):
        ids, start = [*ids, packing.END_ID], 0
        stop = len(ids) % 256 or 256
        while start < len(ids):
            want[i, len([k for k in want if k[0] == i])] = (start, stop - start, crc(ids[start:stop]))
            start, stop = stop, stop + 256
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == want
    ends: dict[int, int] = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 256 and len(ends) <= best_fit([length for _, length, _ in want.values()], 256)
    assert packing.pack_documents(no_docs).count() == 0


def test_fullest_combination_equals_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(200):
        counts = Counter(rng.integers(1, 20, 7).tolist())
        room = int(rng.integers(1, 60))
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        found = packing.fullest(counts, room)
        assert sum(found) == max(s for s in sums if s <= room) and not Counter(found) - counts


def test_page_text(spark):
    # A made-up site whose pages share a claim that no markup names.
    def page(i: int) -> str:
        return (f"<body><header>Site</header><ul class=nav><li>Home</ul><div class=post><h1>Title {i}</h1><p>Body\n {i} &amp; more"
                f"<p>Second {i}<br>line<span class='ad'>Buy</span></div><div class=claim>The best site</div>"
                "<div id='comments'><p>Nice</p></div><script>if (a<b) '</p>'</script><footer>c</footer>")

    pages = [(i, f"http://one.example/{i}", page(i)) for i in range(20)]
    pages += [(90, None, None), (91, "x", ""), (92, "http://two.example/", "<article>Only &lt;this&gt;</article> not this")]
    rows = {r.page_id: r for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert rows[3].text == "Title 3\nBody 3 & more\nSecond 3 line" and rows[3].n_chars == len(rows[3].text)
    assert rows[90].text == rows[91].text == "" and rows[92].text == "Only <this>"
    assert len(rows) == len(pages)


def test_page_text_of_small_sites(spark):
    # Made-up sites of three, two and one different pages; the last holds copies only.
    def page(i: int) -> str:
        return f"<body><div class=post><p>Story {i}</div><div class=x1>The same words everywhere</div>"

    pages = [(10 * site + i, f"http://site{site}.example/{i}", page(i if site > 1 else 0))
             for site, n in ((3, 3), (2, 2), (1, 2)) for i in range(n)]
    rows = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")).collect()}
    both = "Story 0\nThe same words everywhere"
    assert rows == {30: "Story 0", 31: "Story 1", 32: "Story 2", 20: "Story 0", 21: "Story 1", 10: both, 11: both}


def test_article_text_stays(spark):
    # Made-up pages: near copies, a quotation that two articles share, and a page within one form.
    pages = [(i, f"http://near.example/{i}", f"<body><article><h1>Title {i}</h1><p>The same story</article>") for i in range(2)]
    pages += [(100 + i, f"http://large.example/{i}", f"<body><div class=post><h1>Title {i}</h1><p>Story {i}"
               + ("<blockquote>To be quoted</blockquote>" if i < 2 else "") + "</div><div class=claim>Best site</div>")
              for i in range(40)]
    pages += [(200, "http://form.example/", "<body><form id=all><nav>Menu</nav><h1>News</h1><p>Something happened"
               "<label>Search</label><input></form><p>Bye")]
    pages += [(201, "http://form.example/2", "<body><h1>More news</h1><form>Your mail <input></form>")]
    rows = {r.page_id: r.text for r in page_text.main_text(
        spark.createDataFrame(pages, "page_id BIGINT, url STRING, html STRING")).collect()}
    assert [rows[i] for i in range(2)] == ["Title 0\nThe same story", "Title 1\nThe same story"]
    assert rows[100] == "Title 0\nStory 0\nTo be quoted" and rows[139] == "Title 39\nStory 39"
    assert rows[200] == "News\nSomething happened\nBye" and rows[201] == "More news"


def test_every_tenth_of_the_mix_holds_the_sources_by_weight(spark):
    rows = [(i, "w " * (5 + i % 7), "en", "small" if i < 150 else "large", None) for i in range(3000)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"))
    shown = Counter((r.source, min(9, int(10 * r.mix_position))) for r in mixed.collect())
    for source in ("small", "large"):
        total = sum(n for (s, _), n in shown.items() if s == source)
        assert all(abs(shown[source, tenth] - total / 10) < 0.04 * total for tenth in range(10)), shown
