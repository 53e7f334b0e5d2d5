"""Near duplicates: an exact Jaccard join over word shingles.

Two documents link when the Jaccard similarity of their sets of shingles
reaches a threshold.  The join loses no link and never lists all pairs of a
group:

1. Documents with equal sets count as one set, named by its 64-bit hash.
2. A link needs most of a set's shingles to occur in some other set too.  Each
   shingle goes to the task that its hash names; sets that share too few of
   theirs can't link and are left out, and so are shingles that no other set has.
3. The hash universe is cut into segments, their number set by the size band.
   Linked sets differ in fewer places than there are segments, so by the
   pigeonhole principle they agree on some segment, or, where segments are
   compared with one deletion, nearly agree.  Each set indexes only as many
   segments as its possible differences require, those with the rarest shingles.
4. Of the sets that meet under a key, each is compared with the one that has the
   fewest shingles of its own.  Only sets that are then still in different
   components are compared with each other.

Every comparison is exact.
"""
from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from math import exp, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskline.llm import words
from riskline.llm.components import connected_components
from riskline.plans.storage import run_dir, write_and_read

WIDTH, PERCENT = 5, 75
#: Bytes of a shingle's hash that are sent; the task it is sent to fixes more of it.
KEPT = 6
#: Ranges of shingles that are counted one after another in a part, to hold less at once.
RANGES = 16
#: Places of the parity sketch that rules out most pairs before they are compared.
PARITIES = 1024


def set_name(shingles: np.ndarray) -> int:
    """A 64-bit name for a set of hashes, the same in any order."""
    return int(words.mix(words.mix(shingles + np.uint64(1)).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def _measure(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in words.slices(batch):
            sizes, names = [], []
            for s in words.shingle_sets(part.column("text"), words.NON_SPACE, width):
                sizes.append(len(s))
                names.append(set_name(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(names, pa.int64())], ["doc_id", "n_shingles", "set_id"])


def document_sets(docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """``(doc_id, n_shingles, set_id)`` per document; ``set_id`` is null without words."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(partial(_measure, width=width), "doc_id long, n_shingles long, set_id long")


def _by_part(names: np.ndarray, sizes: np.ndarray, owner: np.ndarray, part: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
    """A row for each part, with the shingles that go there and the sets that own them.

    ``owner`` says which set a shingle belongs to, in rising order; ``columns``
    describe the shingles.
    """
    order = np.argsort(part, kind="stable")
    owner, part, columns = owner[order], part[order], [c[order] for c in columns]
    rows, cuts = [], [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(part)]
    for low, high in zip(cuts[:-1], cuts[1:]):
        own, count = np.unique(owner[low:high], return_counts=True)
        rows.append((int(part[low]), names[own].tobytes(), sizes[own].tobytes(), count.tobytes(), *(c[low:high].tobytes() for c in columns)))
    fields = ["part", "names", "sizes", "counts", "keys", "holders"][:4 + len(columns)]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.binary() if k else pa.int32()) for k in range(len(fields))], fields)


PARTS = "part int, names binary, sizes binary, counts binary, keys binary"


def _deal(batches: Iterator[pa.RecordBatch], width: int, parts: int) -> Iterator[pa.RecordBatch]:
    """Deal each set's shingles out by hash; a set that came before is skipped."""
    seen: set[int] = set()
    for batch in batches:
        for piece in words.slices(batch):
            sets, names = [], []
            for s in words.shingle_sets(piece.column("text"), words.NON_SPACE, width):
                if len(s) and (name := set_name(s)) not in seen:
                    seen.add(name)
                    sets.append(s)
                    names.append(name)
            if sets:
                keys, size = np.concatenate(sets), np.array([len(s) for s in sets])
                part = ((keys >> np.uint64(48)) % np.uint64(parts)).astype(np.int32)
                yield _by_part(np.array(names), size, np.repeat(np.arange(len(sets)), size), part, keys.view(np.uint8).reshape(-1, 8)[:, :KEPT])


def _joined(table: pa.Table, column: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(column).to_pylist()), kind)


def _sharer(parts: int) -> Callable[[pa.Table], pa.Table]:
    """Of the shingles dealt to one part, send on those that two or more sets have, by set."""

    def shared(table: pa.Table) -> pa.Table:
        names, sizes, counts = (_joined(table, c, np.int64) for c in ("names", "sizes", "counts"))
        once = np.zeros(len(names), bool)  # tasks may have sent copies of a set
        once[np.unique(names, return_index=True)[1]] = True
        sent, owners, top = _joined(table, "keys", np.uint8).reshape(-1, KEPT), np.repeat(np.arange(len(names), dtype=np.int32), counts), table.column("part")[0].as_py() << 48
        found = []
        for k in range(RANGES):
            chosen = np.flatnonzero((sent[:, 0] % RANGES == k) & once[owners])
            keys = np.zeros((len(chosen), 8), np.uint8)
            keys[:, :KEPT] = sent[chosen]
            keys = keys.view(np.int64).ravel() | top
            _, run, count = np.unique(keys, return_inverse=True, return_counts=True)
            several = count[run] > 1
            found.append((owners[chosen[several]], keys[several], count[run[several]].astype(np.int32)))
        owner, keys, holders = map(np.concatenate, zip(*found))
        order = np.argsort(owner, kind="stable")
        owner, keys, holders = owner[order], keys[order], holders[order]
        return pa.Table.from_batches([_by_part(names, sizes, owner, (names[owner] % parts).astype(np.int32), keys, holders)])

    return shared


def _assembler(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Put the shared shingles of each set together, and keep sets that have enough of them."""

    def assemble(table: pa.Table) -> pa.Table:
        names, sizes, counts = (_joined(table, c, np.int64) for c in ("names", "sizes", "counts"))
        order = np.argsort(np.repeat(names, counts), kind="stable")
        keys, holders = _joined(table, "keys", np.int64)[order], _joined(table, "holders", np.int32)[order]
        own, first, run = np.unique(names, return_index=True, return_inverse=True)
        total = np.bincount(run, counts).astype(np.int64)
        ends, sizes = np.cumsum(total), sizes[first]
        chosen = np.flatnonzero(100 * total >= percent * sizes)
        cuts = [(ends[k] - total[k], ends[k]) for k in chosen]
        return pa.table({"set_id": own[chosen], "n": sizes[chosen], "keys": pa.array([keys[a:b] for a, b in cuts], pa.list_(pa.int64())),
                         "holders": pa.array([holders[a:b] for a, b in cuts], pa.list_(pa.int32())), "parity": pa.array([parity(keys[a:b]) for a, b in cuts], pa.list_(pa.int64()))})

    return assemble


def parity(keys: np.ndarray) -> np.ndarray:
    """Whether an odd number of keys falls into each of ``PARITIES`` places, as 64-bit words.

    Each key that only one of two sets has changes one place, so the sets differ
    in at least as many keys as in places.
    """
    place = words.mix(keys.view(np.uint64)) % np.uint64(PARITIES)
    return np.packbits(np.bincount(place.astype(np.int64), minlength=PARITIES) % 2 == 1).view(np.int64)


def linkable_sets(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``(set_id, n, keys, holders, parity)``: sets that may link, with the shingles they share and how many sets hold each.

    ``n`` counts all shingles of the set.  A linked set shares at least
    ``percent`` of its shingles, so sets that share fewer are left out.
    """
    parts = min(2**15, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    dealt = docs.select(F.lit(None).cast("long").alias("doc_id"), F.col("text").cast("string")).mapInArrow(partial(_deal, width=width, parts=parts), PARTS)
    shared = dealt.groupBy("part").applyInArrow(_sharer(parts), PARTS + ", holders binary")
    return shared.groupBy("part").applyInArrow(_assembler(percent), "set_id long, n long, keys array<long>, holders array<int>, parity array<long>")


def differences(n: int, other: int, percent: int) -> int:
    """Most shingles that only one of two linked sets of these sizes has."""
    return (100 - percent) * (n + other) // (100 + percent)


@lru_cache(None)
def segments(largest: int, percent: int) -> tuple[int, int]:
    """``(number of segments, deletions)`` for sets of up to ``largest`` shingles, at the least cost.

    Without deletions a segment accounts for one difference and costs one key;
    with one deletion it accounts for two and costs a key for each shingle too.
    Of the numbers with which a set seldom needs its empty segments, the
    cheapest is taken.
    """
    need, found = differences(largest, largest, percent) + 1, []
    for deletions in (0, 1):
        for m in range(-(-need // (1 + deletions)), 2 * need + 4):
            mean = largest / m
            empty, single = exp(-mean), mean * exp(-mean)
            lost = (empty, 2 * empty + single)[deletions]
            if m * (1 + deletions - lost) - 3 * (1 + deletions) * sqrt(m * (empty + deletions * single)) >= need:
                found.append((m + deletions * largest, m, deletions))
                break
    _, m, deletions = min(found, default=(0, -(-need // 2), 1))
    return m, deletions


def index_keys(n: int, keys: np.ndarray, holders: np.ndarray, percent: int) -> list[int]:
    """Keys under which a set meets every set that it may link with.

    Bands double in size.  A set is indexed in its own band and, if a linked
    larger set may lie there, in the next one.
    """
    top, out = 100 * n // percent, []
    own = n - len(keys)  # these always differ
    for band in range(n.bit_length(), top.bit_length() + 1):
        m, deletions = segments((1 << band) - 1, percent)
        most = differences(n, min(top, (1 << band) - 1), percent) - own
        if most < 0:
            continue
        hashed = words.mix(keys.view(np.uint64) + np.uint64(band))
        place = (hashed % np.uint64(m)).astype(np.int64)
        salt = words.mix(np.arange(m, dtype=np.uint64) * np.uint64(64) + np.uint64(band))
        total = salt.copy()
        np.add.at(total, place, words.mix(hashed))
        size = np.bincount(place, minlength=m)
        if deletions:
            own_keys = [total[size > 0], (total[place] - words.mix(hashed))[size[place] > 1]]
            if np.minimum(size, 2).sum() <= most:  # too few shingles to do without empty segments
                own_keys.append(salt[size <= 1])
            out.append(words.mix(np.concatenate(own_keys)))
        else:
            rarest = np.full(m, 2**31 - 1, np.int64)  # bounds how many sets have the same segment
            np.minimum.at(rarest, place, holders)
            out.append(words.mix(total[np.lexsort((total, rarest))[:most + 1]]))
    return np.unique(np.concatenate(out)).view(np.int64).tolist() if out else []


def _index(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, holders = batch.column("keys"), batch.column("holders")
        found = [index_keys(n, keys[i].values.to_numpy(), holders[i].values.to_numpy(), percent) for i, n in enumerate(batch.column("n").to_pylist())]
        rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
        flat = pa.array([k for x in found for k in x], pa.int64())
        own = pa.array([len(k) for k in keys], pa.int64())
        yield pa.RecordBatch.from_arrays([flat, *(c.take(pa.array(rows)) for c in (batch.column("set_id"), batch.column("n"), own))], ["key", "set_id", "n", "shared"])


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``(a, b)`` of set ids, those that link."""
    left = sets.select(F.col("set_id").alias("a"), F.col("n").alias("n_a"), F.col("keys").alias("keys_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("n").alias("n_b"), F.col("keys").alias("keys_b"))
    both = F.size(F.array_intersect("keys_a", "keys_b"))
    return pairs.join(left, "a").join(right, "b").where((100 + percent) * both >= percent * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def link_sets(sets: DataFrame, folder: str, percent: int = PERCENT) -> DataFrame:
    """``(node, component)`` for the sets that link with another; ``sets`` as from ``linkable_sets``."""
    keys = sets.select("set_id", "n", "keys", "holders").mapInArrow(partial(_index, percent=percent), "key long, set_id long, n long, shared long")
    keys = write_and_read(keys, os.path.join(folder, "keys"))
    # The set with the fewest shingles of its own is the likeliest to link with the rest.
    hub = F.struct((F.col("n") - F.col("shared")).alias("own"), "set_id")
    hubs = keys.groupBy("key").agg(F.count("*").alias("members"), F.min(hub)["set_id"].alias("hub")).where("members > 1").select("key", "hub")
    met = write_and_read(keys.join(hubs, "key"), os.path.join(folder, "met"))
    votes = met.where("set_id <> hub").groupBy("set_id", "hub").count()
    first = votes.groupBy(F.col("set_id").alias("a")).agg(F.max(F.struct("count", "hub"))["hub"].alias("b"))
    links = write_and_read(_linked(first, sets, percent), os.path.join(folder, "first"))
    known = connected_components(links, os.path.join(folder, "first-components"))

    # Whatever met under a key and is still apart is compared in full.
    label = F.coalesce("component", "set_id").alias("label")
    labelled = met.join(known.withColumnRenamed("node", "set_id"), "set_id", "left").select("key", "set_id", "n", "shared", label)
    labelled = write_and_read(labelled, os.path.join(folder, "labelled"))
    apart = labelled.groupBy("key").agg(F.min("label").alias("l"), F.max("label").alias("h")).where("l <> h").select("key")
    rest = labelled.join(apart, "key", "left_semi").join(sets.select("set_id", "parity"), "set_id")
    rest = write_and_read(rest, os.path.join(folder, "apart"))
    x, y = rest.alias("x"), rest.alias("y")
    total = F.col("x.n") + F.col("y.n")
    enough = (100 + percent) * F.least("x.shared", "y.shared") >= percent * total
    own = F.col("x.n") - F.col("x.shared") + F.col("y.n") - F.col("y.shared")  # differences that are known
    apart_by = own + sum(F.bit_count(F.col("x.parity")[k].bitwiseXOR(F.col("y.parity")[k])) for k in range(PARITIES // 64))
    near = (100 + percent) * apart_by <= (100 - percent) * total
    pairs = x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("x.label") < F.col("y.label")) & enough & near)
    pairs = pairs.select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b")).distinct()
    more = write_and_read(_linked(pairs, sets, percent), os.path.join(folder, "more"))
    return connected_components(links.union(more), os.path.join(folder, "components"))


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``(doc_id, n_shingles, component_id)``, a row for each row of ``docs``.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case.  ``component_id`` is the smallest ``doc_id`` that links reach.  A null
    or blank text has no shingles and links with nothing; a text of fewer than
    ``width`` words has one shingle.  Repeated rows stay, as members of one
    component.  Other columns of ``docs`` are ignored.  Tables between the steps
    go to a new folder in shared storage.
    """
    folder = run_dir(spark, "near_duplicates")
    members = write_and_read(document_sets(docs, width), os.path.join(folder, "documents"))
    sets = write_and_read(linkable_sets(docs, width, percent), os.path.join(folder, "sets"))
    linked = link_sets(sets, folder, percent).withColumnRenamed("node", "set_id")
    named = members.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("low"))
    named = named.join(linked, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = write_and_read(named, os.path.join(folder, "named"))
    lowest = named.groupBy("component").agg(F.min("low").alias("component_id"))
    named = write_and_read(named.join(lowest, "component").select("set_id", "component_id"), os.path.join(folder, "components-of-sets"))
    return members.join(named, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Rows of ``docs`` without near duplicates: of each component, the one with the smallest ``doc_id`` stays."""
    folder = run_dir(spark, "near_duplicates")
    found = near_duplicates(spark, docs, width, percent).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(write_and_read(found, os.path.join(folder, "dropped")), "doc_id", "left_anti")
