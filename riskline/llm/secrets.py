"""Finding credentials in text, and telling live-looking ones from copied examples.

A key that only its owner's texts hold may well be live; one that the texts of
several owners hold is an example that people copy.  So candidates are counted
over the whole corpus by distinct owners and repositories.
"""
from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskline.plans.storage import run_dir, write_and_read

#: Pattern, group that holds the secret, and its least length, by kind and in the order of equal places.
KINDS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
#: Long mixed strings that count as secrets only if they belong to one owner.
OWNED = {"owned": (r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])(?=[0-9_-]*[A-Za-z])[A-Za-z0-9_-]{24,}", 0, 24)}
#: Owners from which on a secret is a copied example.
COPIED = 3


def matches(text: F.Column, pattern: str, group: int) -> F.Column:
    """Matches in their order as ``array<struct<gap, size, secret>>``: characters since the one before, own length, and the secret.

    Matches are the leftmost that don't overlap.  What follows the last one is a
    gap without a match.
    """
    found, inner = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(found, F.length).alias("size"), inner.alias("secret"))
    return F.when(text.rlike(pattern), parts)


def spans(found: DataFrame, kinds: dict[str, tuple[str, int, int]]) -> DataFrame:
    """A row for each secret of the columns ``kinds``, with its ``kind``, ``start`` and ``end`` in characters, and ``free``.

    Secrets that are too short are left out.  ``free`` tells whether a secret
    lies outside those of the kinds in ``KINDS``.  Places come from running sums over a
    text's matches, so the work grows with their number alone.
    """
    each = None
    for k, name in enumerate(kinds):
        own = found.where(F.col(name).isNotNull()).select("row", "owner", "repository", F.lit(k).alias("kind"), F.lit(kinds[name][2]).alias("least"), F.posexplode(name).alias("place", "match"))
        each = own if each is None else each.unionByName(own)
    so_far = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    size = F.coalesce("match.size", F.lit(0)).cast("long")
    each = each.repartition("row").withColumn("end", F.sum(F.col("match.gap") + size).over(so_far)).withColumn("start", F.col("end") - size)
    each = each.where(F.length("match.secret") >= F.col("least"))
    text, base = Window.partitionBy("row"), F.col("kind") < len(KINDS)
    before = F.max(F.when(base, F.col("end"))).over(text.orderBy("start").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    after = F.min(F.when(base, F.col("start"))).over(text.orderBy(F.desc("start")).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    free = ~F.coalesce((before > F.col("start")) | (after < F.col("end")), F.lit(False))
    return each.select("row", "owner", "repository", "kind", "start", "end", F.xxhash64("match.secret").alias("secret"), free.alias("free"))


def find_secrets(spark: SparkSession, docs: DataFrame, owner: str = "source", repository: str = "doc_id", copied: int = COPIED) -> DataFrame:
    """Secrets of each document, a row for each row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the spans of each kind, and
    ``base_spans`` lists them as ``kind:start:end``.  ``spans`` also has strings of
    kind ``owned``: long, mixed, outside the other spans, and held by fewer than
    ``copied`` owners.  ``n_live`` and ``n_copied`` count the document's secrets
    that fewer, or at least, ``copied`` owners hold.  ``live_repositories`` is the
    largest number of repositories that hold one of its live secrets: an owner may
    use a key in a few, while one in very many is rather an example copied within
    a single source.  ``owner`` and ``repository`` name the columns that tell whose
    text it is; a null owner counts as one owner.
    A null text is empty.
    """
    folder, kinds = run_dir(spark, "secrets"), {**KINDS, **OWNED}
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    own = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"), F.col(repository).cast("string").alias("repository"),
                      text.alias("text"))
    found = own.select("doc_id", "owner", "repository", F.monotonically_increasing_id().alias("row"), *(matches(F.col("text"), *kinds[name][:2]).alias(name) for name in kinds))
    found = write_and_read(found, os.path.join(folder, "matches"))
    each = write_and_read(spans(found, kinds).where(F.col("free") | (F.col("kind") < len(KINDS))), os.path.join(folder, "candidates"))

    holders = each.groupBy("secret", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("secret", "owner").agg(F.count("*").alias("repositories"))
    holders = holders.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    holders = write_and_read(holders, os.path.join(folder, "holders"))
    live = F.col("owners") < copied
    base, span = F.col("kind") < len(KINDS), F.struct("start", "kind", "end")
    marked = each.join(holders, "secret").groupBy("row").agg(
        *(F.count_if(F.col("kind") == k).alias(f"n_{name}") for k, name in enumerate(KINDS)),
        F.count_if(live).alias("n_live"), F.count_if(~live).alias("n_copied"), F.max(F.when(live, F.col("repositories"))).alias("live_repositories"),
        F.array_sort(F.collect_list(F.when(base, span))).alias("base_spans"), F.array_sort(F.collect_list(F.when(base | live, span))).alias("spans"))

    names = F.array(*map(F.lit, kinds))
    shown = lambda s: F.coalesce(F.array_join(F.transform(s, lambda x: F.concat_ws(":", names[x["kind"]], x["start"], x["end"])), ","), F.lit("")).alias(s)
    numbers = [*(f"n_{name}" for name in KINDS), "n_live", "n_copied", "live_repositories"]
    return found.select("doc_id", "row").join(marked, "row", "left").fillna(0, numbers).select("doc_id", *numbers[:len(KINDS)], shown("base_spans"), shown("spans"), *numbers[len(KINDS):])


def secret_digests(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``find_secrets`` with the base spans as their SHA-256."""
    found = find_secrets(spark, docs)
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live", "n_copied", "live_repositories")
