"""Packing documents into sequences of a fixed length by minimum bin slack.

For each sequence the combination of remaining lengths that fills it best is
found by a subset-sum search over bit sets, and then removed.  Only lengths
matter for that, so the search works on the number of pieces of each length
(at most as many numbers as a sequence has tokens) and takes a combination
as often as its lengths last.  The pieces are then dealt out to the places of
the plan by their rank among pieces of equal length, as a Spark job.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierscope.llm.encoding import default_tokenizer, text_encoder
from tierscope.llm.tables import stored

CAPACITY = 2048
END_ID = 0
PIECES = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids_crc32 BIGINT"


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """Lengths, as often as ``counts`` has them, that fill ``room`` as far as possible.

    Bit ``s`` of ``reached`` says that some lengths add up to ``s``.  Equal
    lengths go in as bundles of 1, 2, 4, ... pieces.  Long pieces come first,
    so short ones remain to fill later gaps.
    """
    reached, mask, steps = 1, (1 << (room + 1)) - 1, []
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, bundle = min(counts[length], room // length), 1
        while left > 0 and not reached >> room:
            take = min(bundle, left)
            steps.append((length, take, reached))
            reached |= (reached << (length * take)) & mask
            left, bundle = left - take, bundle * 2
        if reached >> room:
            break
    total, found = reached.bit_length() - 1, []
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            found += [length] * take
            total -= length * take
    return found


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """(number of sequences, lengths in each of them), using up all ``counts``.

    The longest remaining piece opens each sequence.
    """
    counts, plan = {x: n for x, n in counts.items() if n}, []
    while counts:
        longest = max(counts)
        counts[longest] -= 1
        lengths = [longest, *fullest({x: n for x, n in counts.items() if n}, capacity - longest)]
        counts[longest] += 1
        uses = {x: lengths.count(x) for x in set(lengths)}
        times = min(counts[x] // n for x, n in uses.items())
        for x, n in uses.items():
            counts[x] -= n * times
            if not counts[x]:
                del counts[x]
        plan.append((times, sorted(lengths, reverse=True)))
    return plan


def _places(plan: list[tuple[int, list[int]]]) -> pd.DataFrame:
    """For each length and part of the plan: from which rank on it is used, how often in a sequence, and where."""
    rows, used, sequence = [], {}, 0
    for times, lengths in plan:
        at = 0
        for length in sorted(set(lengths), reverse=True):
            uses = lengths.count(length)
            rows.append((length, used.get(length, 0), uses, sequence, at))
            used[length] = used.get(length, 0) + times * uses
            at += uses * length
        sequence += times
    return pd.DataFrame(rows, columns=["length", "rank", "uses", "sequence", "offset"]).sort_values(["length", "rank"])


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each one's ``length`` tokens lie.

    Lengths must lie between 1 and ``capacity``.  Pieces of one length are
    ranked in shards, since a third of them may be equally long.
    """
    spark = pieces.sparkSession
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(pieces.withColumn("shard", F.pmod(F.xxhash64(*pieces.columns), F.lit(shards))), "pieces")
    sizes = pieces.groupBy("length", "shard").count()
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "shard", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"))
    order = Window.partitionBy("length", "shard").orderBy(*[c for c in pieces.columns if c not in ("length", "shard")])
    ranked = (pieces.withColumn("rank", F.row_number().over(order) - 1).join(firsts, ["length", "shard"])
              .withColumn("rank", F.col("rank") + F.col("first")).drop("first", "shard"))
    span = 1 << 40
    keys = (places.length * span + places["rank"]).to_numpy()
    first, uses, sequence, offset = (places[c].to_numpy() for c in ("rank", "uses", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(keys, length * span + rank, side="right") - 1
        nth = rank - first[at]
        return pd.DataFrame({"sequence_id": sequence[at] + nth // uses[at],
                             "offset": offset[at] + nth % uses[at] * length})

    return (ranked.withColumn("place", place("length", "rank"))
            .select(*[c for c in pieces.columns if c != "shard"], "place.sequence_id", "place.offset"))


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Encoded documents, each closed by ``END_ID`` and cut if longer than ``capacity``.

    The first piece of a cut document takes what does not fill a whole piece.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = text_encoder(tokenizer), np.array([END_ID], "<u4").tobytes()
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame.doc_id, frame.text):
                ids, start = encoder.encode(text) + end, 0
                total = len(ids) // 4
                stop = total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(cut, PIECES)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Where each piece of every document lies in the packed sequences.

    Null texts count as empty: their only token is the closing one.
    """
    return pack(token_pieces(docs, tokenizer or default_tokenizer(), capacity), capacity)
