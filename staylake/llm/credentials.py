"""Credentials in texts, scanned once per distinct content and rule version."""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylake.session import write_table

from .arrow import batch_function

SPANS = "array<struct<rule:string,start:int,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret; a changed pattern needs a new version.

    A match counts if its group ``group`` has ``least`` characters or more;
    a shorter match is passed over as a whole.
    """

    name: str
    version: int
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def key(self) -> str:
        return f"{self.name}@{self.version}"


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
    Rule("private_key", 1, r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    Rule("web_token", 1, r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def find_secrets(text, missing, rules: tuple[Rule, ...] = RULES) -> Column:
    """Column of spans in ``text`` (code points, end exclusive) of the rules whose keys ``missing`` lists."""
    def start():
        patterns = {r.key: (r, re.compile(r.pattern, re.ASCII)) for r in rules}

        def scan(text, keys):
            found = []
            for key in keys:
                rule, pattern = patterns[key]
                found += [{"rule": key, "start": m.start(), "end": m.end()} for m in pattern.finditer(text)
                          if len(m[rule.group]) >= rule.least]
            return found

        kind = pa.list_(pa.struct([("rule", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return lambda texts, missing: pa.array(
            [scan(t or "", keys) for t, keys in zip(texts.to_pylist(), missing.to_pylist())], kind)

    return batch_function(start, SPANS, columns=2)(text, missing)


def content_address(text: str = "text") -> Column:
    """SHA-256 of a text; NULL counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256))


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what ``ledger`` does not cover yet and return the extended ledger.

    ``versions`` holds every historical version of every path (``path``,
    ``text``).  A ledger row says which ``rules`` (name@version) have run over
    one ``blob`` and the ``spans`` they found.  Only new contents are scanned,
    by all rules, and known contents by new or changed rules; one copy of each
    content is read for that.  With ``ledger`` left out everything is new.
    """
    wanted = F.array(*[F.lit(r.key) for r in rules])
    addressed = versions.select("path", content_address().alias("blob"))
    unseen = addressed.groupBy("blob").agg(F.min(F.struct("path")).alias("copy"))
    if ledger is None:
        unseen = unseen.withColumn("missing", wanted)
    else:
        done = (ledger.select("blob", F.explode("rules").alias("rule")).distinct()
                .groupBy("blob").agg(F.collect_set("rule").alias("done")))
        unseen = (unseen.join(done, "blob", "left")
                  .withColumn("missing", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))))
                  .where(F.size("missing") > 0))
    unseen = unseen.select("blob", F.col("copy.path").alias("path"), "missing")
    # The copy's path is part of the key, so many copies of one text spread out.
    texts = versions.select("path", content_address().alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    same = [texts["blob"] == unseen["blob"], texts["path"].eqNullSafe(unseen["path"])]
    new = texts.join(unseen.hint("shuffle_hash"), same).select(
        unseen["blob"], F.col("missing").alias("rules"), find_secrets(F.col("text"), F.col("missing"), rules).alias("spans"))
    new = write_table(new, "secret_ledger")
    return new if ledger is None else ledger.select("blob", "rules", "spans").unionByName(new)


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Join the ledger's findings back to every path that holds the content.

    Returns ``path`` and ``spans`` (``rule`` without its version, ``start``,
    ``end``) by start, then in the order of ``rules``; one row per row of
    ``versions``, with no spans where nothing was found.
    """
    keys = [r.key for r in rules]
    order = F.create_map(*[F.lit(x) for i, k in enumerate(keys) for x in (k, i)])
    current = (ledger.select("blob", F.explode("spans").alias("s")).where(F.col("s.rule").isin(keys)).distinct()
               .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                   "s.start", order[F.col("s.rule")].alias("at"), "s.end",
                   F.substring_index("s.rule", "@", 1).alias("rule")))).alias("found")))
    return (versions.select("path", content_address().alias("blob")).join(current, "blob", "left")
            .select("path", F.coalesce(
                F.transform("found", lambda s: F.struct(s["rule"].alias("rule"), s["start"].alias("start"),
                                                        s["end"].alias("end"))),
                F.array().cast(SPANS)).alias("spans")))


def secrets_in_documents(documents: DataFrame, ledger: DataFrame | None = None) -> DataFrame:
    """``doc_id`` and ``spans`` of every row of ``documents``.

    NULL texts count as empty and have no spans, repeated rows give repeated
    results, rows without a ``doc_id`` keep their NULL, other columns are
    ignored, and an empty table gives an empty result.
    """
    versions = documents.select(F.col("doc_id").alias("path"), F.col("text").cast("string").alias("text"))
    found = findings_by_path(versions, scan_unseen(versions, ledger))
    return found.withColumnRenamed("path", "doc_id")


def mask_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with every secret overwritten by as many asterisks.

    Texts keep their length; rows without a secret are unchanged.  Every row stays
    one row, repeated ones too; NULL texts stay NULL.
    """
    def start():
        def mask(text, spans):
            for s in spans or ():
                text = text[:s["start"]] + "*" * (s["end"] - s["start"]) + text[s["end"]:]
            return text

        return lambda texts, spans: pa.array([mask(t, s) for t, s in zip(texts.to_pylist(), spans.to_pylist())],
                                             pa.string())

    versions = documents.select(F.col("doc_id").alias("path"), F.col("text").cast("string").alias("text"))
    # Repeated rows of one path have one ledger row each.
    ledger = scan_unseen(versions).where(F.size("spans") > 0).dropDuplicates(["blob"]).select(
        F.col("blob").alias("__blob"), F.col("spans").alias("__spans"))
    marked = documents.join(ledger, content_address() == F.col("__blob"), "left")
    masked = F.when(F.col("__spans").isNull(), F.col("text")).otherwise(
        batch_function(start, "string", columns=2)(F.col("text").cast("string"), F.col("__spans")))
    return marked.withColumn("text", masked).select(*documents.columns)
