"""Secret scans that remember what they have seen.

Every version of a text is named by the SHA-256 of its content, its blob.  A
ledger keeps the findings of each pair of blob and rule version.  A scan looks
only at pairs that the ledger lacks, once for each blob however many paths
hold it, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierscope.llm.tables import stored
from tierscope.session import work_folder
from tierscope.sources.store import _fs

# Kind, pattern, group that holds the secret, and its least length.  The order
# settles which of two findings at the same place comes first.
RULES = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile(r"[0-9a-f]{24,}"), 0, 24),
    ("private", re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?"), 0, 1),
    ("web", re.compile(r"\beyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"), 0, 1),
    ("host", re.compile(r"\b(?:gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}|AIza[A-Za-z0-9_-]{35})"), 0, 1),
]
BASE_KINDS = ("assign", "access", "hex")
RULE_VERSION = hashlib.sha256(repr([(k, p.pattern, p.flags, g, n) for k, p, g, n in RULES]).encode()).hexdigest()[:16]

FINDINGS = "n_assign BIGINT, n_access BIGINT, n_hex BIGINT, base_sha256 STRING, spans STRING"


def find_secrets(text: str | None) -> list[tuple[int, int, str]]:
    """(start, end, kind) of every secret; matches of one rule do not overlap."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(RULES):
        for m in pattern.finditer(text or ""):
            if len(m.group(group)) >= least:
                found.append((m.start(), order, m.end(), kind))
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def _listed(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def findings(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        spans = find_secrets(text)
        kinds = [kind for _, _, kind in spans]
        base = _listed([s for s in spans if s[2] in BASE_KINDS])
        rows.append((*[kinds.count(k) for k in BASE_KINDS], hashlib.sha256(base.encode()).hexdigest(), _listed(spans)))
    return pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def redacted(texts: pd.Series) -> pd.Series:
    """Texts with every secret replaced by its kind in brackets."""
    out = []
    for text in texts:
        parts, at = [], 0
        for start, end, kind in find_secrets(text):
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        out.append("".join([*parts, text[at:]]) if parts else text)
    return pd.Series(out, dtype="object")


def read_ledger(docs: DataFrame, ledger: str) -> DataFrame:
    """Findings by blob and rule version; no rows where the ledger is new."""
    spark = docs.sparkSession
    path, fs = _fs(spark, ledger)
    schema = f"blob STRING, rule_version STRING, {FINDINGS}"
    if not fs.exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(ledger)


def scan(docs: DataFrame, ledger: str, path: str = "doc_id") -> DataFrame:
    """``path`` and findings of every row, scanning only what ``ledger`` lacks.

    New findings are added to the ledger, a folder of Parquet files.  Null
    texts count as empty.  A path that has had several contents gets one row for each.
    """
    contents = docs.select(F.col(path).alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    contents = contents.withColumn("blob", F.sha2("text", 256))
    paths = stored(contents.select("path", "blob"), "paths")
    known = read_ledger(docs, ledger).where(F.col("rule_version") == RULE_VERSION)
    unseen = (paths.groupBy("blob").agg(F.min("path").alias("first_path"))
              .join(known.select("blob"), "blob", "left_anti").withColumnRenamed("blob", "unseen"))
    new = contents.join(unseen, F.col("path").eqNullSafe(F.col("first_path")) & (F.col("blob") == F.col("unseen")))
    (new.select("blob", F.lit(RULE_VERSION).alias("rule_version"), F.pandas_udf(findings, FINDINGS)("text").alias("found"))
     .select("blob", "rule_version", "found.*").write.mode("append").parquet(ledger))
    known = read_ledger(docs, ledger).where(F.col("rule_version") == RULE_VERSION).dropDuplicates(["blob"])
    return paths.join(known, "blob").select(F.col("path").alias(path), *known.columns[2:])


def scan_documents(docs: DataFrame) -> DataFrame:
    """Findings of every document, with a ledger that starts empty."""
    return scan(docs, work_folder(docs.sparkSession, "ledger"))


def without_secrets(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """``docs`` with the secrets that a scan finds replaced in their texts.

    Texts without secrets are left as they are; ``n_chars`` follows the text.
    """
    found = scan(docs, ledger or work_folder(docs.sparkSession, "ledger"))
    hit = found.where(F.col("spans") != "").select(F.col("doc_id").alias("hit_id")).distinct()
    text = F.when(F.col("hit_id").isNotNull(), F.pandas_udf(redacted, "string")("text")).otherwise(F.col("text"))
    return (docs.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").withColumn("text", text)
            .withColumn("n_chars", F.when(F.col("hit_id").isNotNull(), F.length("text").cast("long")).otherwise(F.col("n_chars")))
            .select(*docs.columns))
