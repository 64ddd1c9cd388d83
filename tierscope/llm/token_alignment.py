"""Alignment of the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into pieces of its bytes.  Where tokens of both end
at the same byte, a group ends: the ends of each side become a dictionary from
end to place, the keys common to both are sorted, and each stretch between two
of them is a group.  All tokens of a group are linked across the two sides.

How telling a link is depends on the number of documents that have it.  Links
are numbered within blocks of documents, so only one row for each block and
distinct link is shuffled to count them, however common the link is.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, count

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm.encoding import BYTE_LETTERS, CUT, PLAIN, WIDE, default_tokenizer, text_encoder
from tierscope.llm.tables import stored

MOST_REMEMBERED = 400_000
# A letter with an ASCII mark behind it.
WORD_AND_MARK = re.compile(r"[A-Za-zÀ-ÖØ-öø-ɏ][!-&(-/:-@\[-`{-~]")
# Links of a group that are listed as they come; those of larger groups are counted first.
FEW = 64
# Distinct links of documents, summed over the documents of a block.
LINKS_AT_ONCE = 6_000_000
NO_ID = -(2**63)
DIGEST = "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups_sha256 STRING"
# A link as one number: the id of the first side, then that of the second.
SECOND_BITS = 32


def default_pieces() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def aligned_groups(a: list[int], b: list[int], sizes_a: list[int], sizes_b: list[int]) -> list[tuple[list[int], list[int]]]:
    """The ids of both sides in each group, from the ids and the sizes of their tokens in bytes."""
    ends_a, ends_b = dict(zip(accumulate(sizes_a), count(1))), dict(zip(accumulate(sizes_b), count(1)))
    common = sorted(ends_a.keys() & ends_b.keys())
    cuts_a, cuts_b = [0, *map(ends_a.get, common)], [0, *map(ends_b.get, common)]
    return [(a[i:j], b[k:m]) for i, j, k, m in zip(cuts_a, cuts_a[1:], cuts_b, cuts_b[1:])]


class PieceAlignments(dict):
    """Alignments of pieces of text that follow a space, remembered.

    Both tokenizers start a new token at a single space between two characters
    that are not white space, so groups end there and each distinct piece
    needs aligning only once.  The same holds between a word and the marks
    behind it, unless the piece vocabulary joins letters and marks.

    A value is None if the tokens of either side don't spell the piece, else
    its numbers of tokens, groups and links, the groups as text, and links
    with their times.  Pieces not met for a while are forgotten.
    """

    def __init__(self, tokenizer: str, pieces: str) -> None:
        import sentencepiece

        super().__init__()
        self.older, self.marks = {}, {}
        self.encoder = text_encoder(tokenizer)
        letter_bytes = {chr(letter): byte for byte, letter in BYTE_LETTERS.items()}
        self.bytes_a = {i: bytes(letter_bytes.get(x, ord(x) & 255) for x in token)
                        for token, i in self.encoder.ids.tokenizer.get_vocab().items()}
        self.model = sentencepiece.SentencePieceProcessor(model_file=pieces)
        written = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        self.bytes_b = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(written)]
        self.marks_apart = not any(WORD_AND_MARK.search(p) for i, p in enumerate(written)
                                   if not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)))

    def __missing__(self, piece: str) -> tuple | None:
        found = self.older.get(piece, piece)
        if found is piece:
            plain = None if piece.startswith(" ") or not self.marks_apart else PLAIN.fullmatch(piece)
            if plain and plain[2]:
                word, marks = self[plain[1]], self._marks(plain[2])
                found = word and marks and (*map(sum, zip(word[:4], marks[:4])), f"{word[4]};{marks[4]}",
                                            word[5] + marks[5], word[6] + marks[6])
            else:
                ids = self.encoder.encode(" " + piece) if piece.startswith(" ") else self.encoder.ids[piece]
                found = self._aligned(ids, self.model.encode(piece), " " + piece)  # this model adds the space itself
        if len(self) >= MOST_REMEMBERED // 2:
            self.older = dict(self)
            self.clear()
        self[piece] = found
        return found

    def _marks(self, marks: str) -> tuple | None:
        """The alignment of marks right behind a word."""
        if marks not in self.marks:
            ids = self.model.encode("a" + marks)[len(self.model.encode("a")):]
            found = self._aligned(self.encoder.encode(marks), ids, marks)
            if len(self.marks) >= MOST_REMEMBERED // 10:
                return found
            self.marks[marks] = found
        return self.marks[marks]

    def _aligned(self, a: bytes, b: list[int], text: str) -> tuple | None:
        a = array("I", a).tolist()
        spelt_a, spelt_b = [self.bytes_a[i] for i in a], [self.bytes_b[i] for i in b]
        if not b"".join(spelt_a) == b"".join(spelt_b) == text.encode():
            return None
        groups = aligned_groups(a, b, [*map(len, spelt_a)], [*map(len, spelt_b)])
        links, times, n_links = array("q"), array("q"), 0
        for own, other in groups:
            n_links += len(own) * len(other)
            if len(own) * len(other) <= FEW:
                links.extend([i << SECOND_BITS | j for i in own for j in other])
                times.extend([1] * (len(own) * len(other)))
            else:
                others = Counter(other).items()
                for i, n in Counter(own).items():
                    links.extend([i << SECOND_BITS | j for j, _ in others])
                    times.extend([n * m for _, m in others])
        written = ";".join([f"{','.join(map(str, own))}|{','.join(map(str, other))}" for own, other in groups])
        return len(a), len(b), len(groups), n_links, written, links.tobytes(), times.tobytes()


@lru_cache(maxsize=1)
def piece_alignments(tokenizer: str, pieces: str) -> PieceAlignments:
    """The memory of a Python process, so that later tasks find what earlier ones aligned."""
    return PieceAlignments(tokenizer, pieces)


def align(text: str | None, known: PieceAlignments) -> tuple[tuple, np.ndarray, np.ndarray]:
    """Numbers of tokens, groups and links with the groups' checksum, then distinct links and their times."""
    text = text or ""
    cuts = WIDE.search(text) or text.startswith(" ") or text.endswith(" ")
    found = [known[p] for p in (CUT.split(text) if cuts else text.split(" "))] if text else [None]
    if None in found:
        return (0, 0, 0, 0, ""), np.zeros(0, np.int64), np.zeros(0, np.int64)
    n_a, n_b, n_groups, n_links, groups, links, times = zip(*found)
    links, at = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
    times = np.bincount(at, np.frombuffer(b"".join(times), np.int64)).astype(np.int64)
    checksum = hashlib.sha256(";".join(groups).encode()).hexdigest()
    return (sum(n_a), sum(n_b), sum(n_groups), sum(n_links), checksum), links, times


def _aligned_blocks(docs: DataFrame, tokenizer: str, pieces: str) -> DataFrame:
    """Every document's alignment, with its links as places in its block's list.

    The first document of a block also carries that list (``block_links``)
    and how many of the block's documents hold each link (``block_docs``).
    """
    def blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, number, size, rows, held = piece_alignments(tokenizer, pieces), 0, 0, [], []

        def block() -> pd.DataFrame:
            links, at, n_docs = np.unique(np.concatenate([x for x, _ in held]), return_inverse=True, return_counts=True)
            ends = np.cumsum([len(x) for x, _ in held])[:-1]
            frame = pd.DataFrame(rows, columns=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"])
            frame["links"] = [x.tobytes() for x in np.split(at.astype("<i4"), ends)]
            frame["times"] = [x.astype("<i4" if x.max(initial=0) < 2**31 else "<i8").tobytes() for _, x in held]
            lists = [None] * (len(frame) - 1)
            frame["block_links"], frame["block_docs"] = [links, *lists], [n_docs, *lists]
            frame["block"] = (TaskContext.get().partitionId() << 32) + number
            return frame

        for frame in frames:
            for doc_id, text in zip(frame.doc_id, frame.text):
                numbers, links, times = align(text, known)
                rows.append((doc_id, *numbers))
                held.append((links, times))
                size += len(links)
                if size >= LINKS_AT_ONCE:
                    yield block()
                    number, size, rows, held = number + 1, 0, [], []
        if rows:
            yield block()

    return docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), "text").mapInPandas(
        blocks, DIGEST + ", links BINARY, times BINARY, block_links ARRAY<BIGINT>, block_docs ARRAY<BIGINT>, block BIGINT")


def link_counts(aligned: DataFrame) -> DataFrame:
    """``link``, ``n_docs`` (how many documents hold it) and ``best``: no link of its first id has more."""
    counts = aligned.groupBy("link").agg(F.sum("docs").alias("n_docs"))
    first = Window.partitionBy(F.shiftright("link", SECOND_BITS))
    return counts.withColumn("best", F.col("n_docs") == F.max("n_docs").over(first))


def align_documents(docs: DataFrame, tokenizer: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer align in each document.

    Returns ``doc_id``, the numbers of tokens (``n_a``, ``n_b``), groups and
    links, ``groups_sha256`` over all ids by group, ``n_best`` (links that no
    other link of their first id outnumbers in documents) and ``count_sum``
    (the documents of each link, summed over the links).  Null and empty texts,
    and those that either side doesn't spell byte for byte, have zeros and an
    empty checksum.  Repeated rows are documents of their own.
    """
    aligned = stored(_aligned_blocks(docs, tokenizer or default_tokenizer(), pieces or default_pieces()), "aligned")
    held = aligned.where("block_links IS NOT NULL").select(
        "block", F.posexplode(F.arrays_zip(F.col("block_links").alias("link"), F.col("block_docs").alias("docs")))).select(
        "block", F.col("pos").alias("place"), "col.link", "col.docs")
    counted = held.join(link_counts(held), "link").select(
        F.col("block").alias("link_block"), "place", "n_docs", "best")

    def add_counts(docs: pd.DataFrame, links: pd.DataFrame) -> pd.DataFrame:
        n_docs, best = np.zeros(len(links), np.int64), np.zeros(len(links), np.int64)
        n_docs[links.place], best[links.place] = links.n_docs, links.best
        n_best, count_sum = [], []
        for at, times, n_links in zip(docs.links, docs.times, docs.n_links):
            at = np.frombuffer(at, "<i4")
            times = np.frombuffer(times, "<i4" if len(times) == 4 * len(at) else "<i8").astype(np.int64)
            n_best.append(int(times @ best[at]))
            count_sum.append(int(times @ n_docs[at]))
        return docs.drop(columns=["links", "times", "block"]).assign(n_best=n_best, count_sum=count_sum)

    digests = aligned.drop("block_links", "block_docs").groupBy("block").cogroup(counted.groupBy("link_block"))
    return digests.applyInPandas(add_counts, DIGEST + ", n_best BIGINT, count_sum BIGINT").withColumn(
        "doc_id", F.nullif("doc_id", F.lit(NO_ID)))
