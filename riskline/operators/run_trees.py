"""Random forests, extremely randomised trees and boosted trees for many training runs at once.

All trees of all runs grow together, a level in each pass.  Inputs are binned once
per run, at their distinct values or, if there are many, at quantiles.  Tasks count the
rows of open nodes by bin; the counts of a few trees meet in one place, where each node's
split is chosen, and only the splits come to the driver.  Draws follow from hashes of
records, trees and nodes, so they depend neither on other runs nor on how rows are dealt out.
"""
from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.operators.run_sums import runs_of
from riskline.spec import SEED

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
LEAF, OPEN = -1, -2
#: Trees whose counts are sent together.
TREES_AT_ONCE = 10
#: Values of a shared code, and rows in a block of codes.
SHIFT, BLOCK_ROWS = 6, 32_768
SHARED = 1 << SHIFT
#: Levels of a tree that rows pass at once: the places below them are the bits of a number.
QUICK, EVERY = 6, np.uint64(2 ** 64 - 1)
#: Rows of a run that a task holds at a time.
ROWS_HELD = 4_000_000
#: Boosting rounds after which the rows' margins are stored.
ROUNDS_KEPT = 10
BLOCKS = "run_id long, record_id binary, label binary, codes binary, margin binary"


def uniform(*numbers: np.ndarray | int) -> np.ndarray:
    """A number from 0 to 1 for each combination of whole numbers, as if drawn at random."""
    x = np.uint64(0x9E3779B97F4A7C15)
    with np.errstate(over="ignore"):
        for n in numbers:
            x = (np.asarray(n).astype(np.int64).view(np.uint64) + x) * np.uint64(0xBF58476D1CE4E5B9)
            x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
            x = x ^ (x >> np.uint64(29))
    return (x >> np.uint64(11)) * 2.0 ** -53


#: How often a bootstrap sample holds a row, by a number drawn from 0 to 65535.
TIMES = np.searchsorted(np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)])), (np.arange(65536) + 0.5) / 65536).astype(float)


class Codes:
    """How a run's inputs are written: several with few bins share one code, so that one count serves them all."""

    def __init__(self, own: dict):
        self.bins = np.where(own["used"], np.clip(np.isfinite(own["cuts"]).sum(axis=1), 1, BINS), 1)
        shared: list[list[int]] = []
        self.step, self.code = np.ones(len(self.bins), np.int64), np.zeros(len(self.bins), np.int64)
        sizes: list[int] = []
        for k in np.argsort(-self.bins, kind="stable"):
            at = next((g for g, size in enumerate(sizes) if size * self.bins[k] <= SHARED), len(sizes))
            if at == len(sizes):
                sizes.append(1)
                shared.append([])
            shared[at].append(k)
            self.code[k], self.step[k] = at, sizes[at]
            sizes[at] *= self.bins[k]
        #: Each input's bin by the value of its code.
        self.digits = (np.arange(SHARED) // self.step[:, None] % self.bins[:, None]).astype(np.uint8)
        order = [k for inputs in shared for k in inputs]
        self.first = np.zeros(len(self.bins), np.int64)
        self.first[order] = np.cumsum([0, *self.bins[order]])[:-1]
        self.width = int(self.bins.sum())
        #: Per code the matrix that adds up its values by the bins of its inputs.
        self.spread = [np.concatenate([self.digits[k][:, None] == np.arange(self.bins[k]) for k in inputs], axis=1).astype(float) for inputs in shared]

    def of(self, x: np.ndarray, cuts: np.ndarray) -> np.ndarray:
        """The codes of rows of filled inputs, ``(rows, codes)``."""
        out = np.zeros((len(x), len(self.spread)), np.uint8)
        for k in np.flatnonzero(self.bins > 1):
            out[:, self.code[k]] += (np.minimum(np.searchsorted(cuts[k], x[:, k]), self.bins[k] - 1) * self.step[k]).astype(np.uint8)
        return out


def packed(batches: Iterator[pa.RecordBatch], prepared: dict[int, dict]) -> Iterator[pa.RecordBatch]:
    """Blocks of a run's rows (``BLOCKS``) from rows with ``run_id``, ``record_id``, ``label`` and ``x``."""
    now, held = None, []

    def block() -> pa.RecordBatch:
        record, label, x = (np.concatenate([c[k] for c in held]) for k in ("record_id", "label", "x"))
        own = prepared[now]
        values = [record.astype(np.int64), label.astype(np.uint8), Codes(own).of(x, own["cuts"]), np.zeros(len(x))]
        return pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), *(pa.array([v.tobytes()], pa.binary()) for v in values)], ["run_id", "record_id", "label", "codes", "margin"])

    for batch in batches:
        for run, c in runs_of(batch):
            if held and (run != now or sum(len(h["x"]) for h in held) + len(c["x"]) > BLOCK_ROWS):
                yield block()
                held = []
            now = run
            held.append(c)
    if held:
        yield block()


@dataclass
class Block:
    """Some rows of a run."""

    record: np.ndarray
    label: np.ndarray
    codes: np.ndarray
    margin: np.ndarray
    #: What ``tests`` found, as all trees need it.
    tested: np.ndarray | None = None

    def columns(self) -> np.ndarray:
        return np.ascontiguousarray(self.codes.T).astype(np.int64)

    def tests(self, codes: Codes) -> np.ndarray:
        """For each bin of each input the rows up to it, and the others, as bits: ``(2, bins of all inputs, words of 64 rows)``."""
        if self.tested is not None:
            return self.tested
        out = np.zeros((codes.width, -(-len(self.label) // 64) * 8), np.uint8)
        for k, digits in enumerate(codes.digits):
            own = digits.take(self.codes[:, codes.code[k]])
            for cut in range(codes.bins[k]):
                bits = np.packbits(own <= cut, bitorder="little")
                out[codes.first[k] + cut, :len(bits)] = bits
        self.tested = np.stack([out, ~out]).view(np.uint64)
        return self.tested


def blocks_of(batch: pa.RecordBatch) -> Iterator[tuple[int, Block]]:
    run, *columns = batch.columns
    for k, r in enumerate(run.to_pylist()):
        record, label, codes, margin = (np.frombuffer(column[k].as_buffer(), kind) for column, kind in zip(columns, (np.int64, np.uint8, np.uint8, np.float64)))
        yield r, Block(record, label, codes.reshape(len(label), -1), margin)


def held_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[Block]]]:
    """Consecutive blocks of the same run, of a bounded number of rows."""
    now, held, rows = None, [], 0
    for batch in batches:
        for run, block in blocks_of(batch):
            if held and (run != now or rows + len(block.label) > ROWS_HELD):
                yield now, held
                held, rows = [], 0
            now = run
            held.append(block)
            rows += len(block.label)
    if held:
        yield now, held


@dataclass
class Forest:
    """Trees of one run; node i has the children 2i + 1 and 2i + 2.  Rows with a bin up to ``cut`` go left."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray
    gain: np.ndarray

    @classmethod
    def planted(cls, trees: int, depth: int, inputs: int) -> "Forest":
        shape = trees, 2 ** (depth + 1) - 1
        feature = np.full(shape, LEAF, np.int8)
        feature[:, 0] = OPEN
        return cls(feature, np.zeros(shape, np.uint8), np.zeros(shape), np.zeros((trees, inputs)))

    def rules(self, codes: Codes, levels: int) -> "Rules":
        """What leads rows from the root down ``levels`` levels; below a leaf all go left."""
        quick = min(levels, QUICK)
        left = np.full((len(self.feature), len(codes.spread), SHARED), EVERY)
        steps = []
        for level in range(levels):
            feature, cut = (a[:, 2 ** level - 1:2 ** (level + 1) - 1] for a in (self.feature, self.cut))
            right = (codes.digits[np.maximum(feature, 0)] > cut[..., None]) & (feature >= 0)[..., None]
            asked, node = codes.code[np.maximum(feature, 0)], np.arange(2 ** level)
            if level < quick:
                half = np.uint64(2 ** (quick - level - 1))
                passed = ((np.uint64(1) << half) - np.uint64(1)) << (node.astype(np.uint64) * np.uint64(2) * half)
                np.bitwise_and.at(left, (np.arange(len(feature))[:, None], asked), np.where(right, ~passed[:, None], EVERY))
            else:
                steps.append((asked, (2 * node[:, None] + right).reshape(len(feature), -1)))
        return Rules([[(code, table) for code, table in enumerate(own) if (table != EVERY).any()] for own in left], steps)

    def ends(self, levels: int) -> np.ndarray:
        """The value of each place on a level; below a leaf it is the leaf's."""
        now = self.value[:, :1]
        for level in range(levels):
            first = 2 ** level - 1
            split = np.repeat(self.feature[:, first:2 * first + 1] >= 0, 2, axis=1)
            now = np.where(split, self.value[:, 2 * first + 1:4 * first + 3], np.repeat(now, 2, axis=1))
        return now

    def nodes(self, cuts: np.ndarray) -> dict[str, np.ndarray]:
        """The nodes in use, one after another: ``child`` is the place of a split node's left child, beside the right one."""
        used = np.zeros(self.feature.shape, bool)
        used[:, 0] = True
        for k in range(used.shape[1] // 2):
            used[:, 2 * k + 1] = used[:, 2 * k + 2] = used[:, k] & (self.feature[:, k] >= 0)
        place = (np.cumsum(used.ravel()) - 1).reshape(used.shape)
        tree, node = np.nonzero(used)
        feature = self.feature[tree, node]
        left = np.minimum(2 * node + 1, used.shape[1] - 1)
        return {"feature": feature, "threshold": np.where(feature >= 0, cuts[np.maximum(feature, 0), self.cut[tree, node]], 0.0), "value": self.value[tree, node],
                "child": np.where(feature >= 0, place[tree, left], 0), "roots": place[:, 0]}


def tree_values(x: np.ndarray, nodes: dict[str, np.ndarray], depth: int) -> np.ndarray:
    """Each tree's value for each row of inputs, ``(trees, rows)``."""
    leaf, every = nodes["feature"] < 0, np.arange(len(nodes["feature"]))
    feature, threshold, child = np.maximum(nodes["feature"], 0).astype(np.int64), np.where(leaf, np.inf, nodes["threshold"]), np.where(leaf, every, nodes["child"])
    flat, start, out = x.ravel(), np.arange(len(x)) * x.shape[1], np.empty((len(nodes["roots"]), len(x)))
    for k, root in enumerate(nodes["roots"]):
        at = np.full(len(x), root, np.int64)
        for _ in range(depth):
            at = child.take(at) + (flat.take(feature.take(at) + start) > threshold.take(at))
        out[k] = nodes["value"].take(at)
    return out


def drawn(record: np.ndarray, tree: int) -> np.ndarray:
    """A number from 0 to 65535 for each record in a tree, as if drawn at random."""
    with np.errstate(over="ignore"):
        x = (record.view(np.uint64) + np.uint64(tree + 1) * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
    return (x >> np.uint64(48)).view(np.int64)


def purity(sums: np.ndarray) -> np.ndarray:
    """Weight of a node times its classes' squared shares; splits that raise it most lower the Gini impurity most."""
    weight = sums[..., 1] + sums[..., 2]
    return np.divide(sums[..., 1] ** 2 + sums[..., 2] ** 2, weight, out=np.zeros_like(weight), where=weight > 0)


def explained(sums: np.ndarray) -> np.ndarray:
    """Rows of a node times their squared mean; splits that raise it most lower the variance most."""
    return np.divide(sums[..., 1] ** 2, sums[..., 0], out=np.zeros_like(sums[..., 1]), where=sums[..., 0] > 0)


def look_up(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """``values[at]`` for places known to be there; without the check it takes less than half the time."""
    return values.take(at, mode="wrap")


@dataclass
class Rules:
    """The ways through some trees.

    Each value of a code rules out some of the places on level ``QUICK``; the first place
    that all codes of a row leave is where it ends up (QuickScorer; Lucchese et al., 2015).
    Further levels follow one by one: the code that each node asks for, and the place below for each value.
    """

    left: list[list[tuple[int, np.ndarray]]]
    steps: list[tuple[np.ndarray, np.ndarray]]

    def places(self, columns: np.ndarray, tree: int) -> np.ndarray:
        """The place that a tree leads each row to; ``columns`` are the rows' codes, ``(codes, rows)``."""
        count = columns.shape[1]
        if self.left[tree]:
            (code, table), *others = self.left[tree]
            open_to = look_up(table, columns[code])
            for code, table in others:
                open_to &= look_up(table, columns[code])
            open_to &= ~open_to + np.uint64(1)
            # The exponent of a power of two as a double.
            at = (open_to.astype(float).view(np.int64) >> 52) - 1023
        else:
            at = np.zeros(count, np.int64)
        for asked, below in self.steps:
            at = look_up(below[tree], (at << SHIFT) + look_up(columns.ravel(), look_up(asked[tree], at) * count + np.arange(count)))
        return at


@dataclass
class Growth:
    """How trees grow: ``merit`` of a node's sums, least rows of a child, a few inputs tried per node or all, random cuts or the best."""

    merit: Callable[[np.ndarray], np.ndarray]
    depth: int
    least: int
    some_inputs: bool = False
    random_cuts: bool = False
    bootstrap: bool = False

    def inputs(self, node: np.ndarray, own: dict) -> np.ndarray:
        """The inputs that are counted for each node: those that are tried, or all in the order in which they are."""
        usable = np.flatnonzero(own["used"])
        if not self.some_inputs:
            return np.broadcast_to(usable, (len(node), len(usable)))
        order = np.argsort(uniform(SEED, node[:, None], usable[None, :]), axis=1)
        return usable[order if self.random_cuts else order[:, :max(1, isqrt(len(usable)))]]

    def choose(self, node: np.ndarray, pairs: np.ndarray, own: dict, codes: Codes, weights: tuple[float, float] | None) -> np.ndarray:
        """Per node its key, best input, cut and gain, and the sums left and right; no input without a split.

        ``pairs`` are two sums by the bins of all inputs: rows of each class, which get their ``weights``, or rows and their measure.
        """
        inputs = self.inputs(node, own)
        bin_of = codes.first[inputs][..., None] + np.arange(BINS)
        there = (np.arange(BINS) < codes.bins[inputs][..., None])[:, None]
        one, two = (np.take_along_axis(pairs[:, :, None], np.minimum(bin_of, codes.width - 1)[:, None], 3) * there).transpose(1, 0, 2, 3)
        sums = np.stack([one, two, np.zeros_like(one)] if weights is None else [one + two, one * weights[0], two * weights[1]], axis=-1)
        left = np.cumsum(sums, axis=2)
        total = left[:, :, -1:]
        right = total - left
        gain = self.merit(left) + self.merit(right) - self.merit(total)
        usable = (left[..., 0] >= self.least) & (right[..., 0] >= self.least)
        if self.random_cuts:
            held = sums[..., 0] > 0
            low, high = held.argmax(axis=2), BINS - 1 - held[..., ::-1].argmax(axis=2)
            values, place = own["cuts"][inputs], np.arange(BINS)
            first, last = (np.take_along_axis(values, k[..., None], 2)[..., 0] for k in (low, high))
            drawn = first + (last - first) * uniform(SEED + 1, node[:, None], inputs)
            cut = np.clip((values <= drawn[..., None]).sum(axis=2) - 1, low, np.maximum(high - 1, low))
            varies = high > low
            usable &= (place == cut[..., None]) & (varies & (np.cumsum(varies, axis=1) <= max(1, isqrt(inputs.shape[1]))))[..., None]
        gain = np.where(usable, gain, -np.inf).reshape(len(node), -1)
        best = gain.argmax(axis=1)
        every, (column, cut) = np.arange(len(node)), np.divmod(best, BINS)
        found = gain[every, best] > (-1e-9 if self.random_cuts else 1e-9)
        sides = np.where(found[:, None, None], np.stack([left[every, column, cut], right[every, column, cut]], axis=1), np.stack([total[:, 0, 0], 0 * total[:, 0, 0]], axis=1))
        return np.column_stack([node, np.where(found, inputs[every, column], LEAF), cut, np.where(found, gain[every, best], 0), sides.reshape(len(node), -1)])


def led_to(tests: np.ndarray, feature: np.ndarray, cut: np.ndarray, wanted: np.ndarray, level: int, codes: Codes, count: int) -> np.ndarray:
    """Those of ``count`` rows that a tree leads to the ``wanted`` places of a level, found by their bits from there up to the root."""
    place, found = np.flatnonzero(wanted), None
    for above in reversed(range(level)):
        right, place = place & 1, place >> 1
        node = 2 ** above - 1 + place
        passed = tests[right, codes.first[feature[node]] + cut[node]]
        found = passed if found is None else np.bitwise_and(found, passed, out=passed)
        second = np.flatnonzero(place[1:] == place[:-1]) + 1
        if len(second):
            found[second - 1] |= found[second]
            kept = np.ones(len(place), bool)
            kept[second] = False
            place, found = place[kept], found[kept]
    return np.flatnonzero(np.unpackbits(found[0].view(np.uint8), count=count, bitorder="little").view(bool))


def cells_of(sums: list[np.ndarray], codes: Codes) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of all sums that aren't 0, from each tree's sums by the values of its codes."""
    found = [np.concatenate([own.reshape(-1, SHARED) @ spread for own, spread in zip(total, codes.spread)], axis=1).ravel() for total in sums]
    every = np.concatenate(found)
    full = np.flatnonzero(every)
    return full.astype(np.uint32), every[full]


def count_roots(blocks: list[Block], trees: range, growth: Growth, codes: Codes) -> list[np.ndarray]:
    """The rows of both classes by the values of their codes, for each tree.

    All rows are at the root, so trees without bootstrap samples share one count, and the
    whole numbers of two samples are added up as the halves of one.
    """
    sums = [np.zeros((len(codes.spread), 2 * SHARED)) for _ in trees]
    half = 2.0 ** 26
    for block in blocks:
        keys = block.columns()
        keys += block.label.astype(np.int64) * SHARED
        if not growth.bootstrap:
            sums[0] += [np.bincount(key, minlength=2 * SHARED) for key in keys]
            continue
        for k in range(0, len(trees), 2):
            times = look_up(TIMES, drawn(block.record, trees[k]))
            if k + 1 < len(trees):
                times += half * look_up(TIMES, drawn(block.record, trees[k + 1]))
            both = np.stack([np.bincount(key, times, 2 * SHARED) for key in keys])
            second = np.floor(both / half)
            sums[k] += both - half * second
            if k + 1 < len(trees):
                sums[k + 1] += second
    return sums if growth.bootstrap else [sums[0]] * len(trees)


def count_cells(blocks: list[Block], forest: Forest, first: int, level: int, growth: Growth, codes: Codes, measures: list[np.ndarray] | None,
                counted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of all sums that aren't 0, for some trees: by node, two sums and the bins of all inputs.

    The sums are the rows of both classes or, with ``measures``, rows and their measure.
    The nodes are those that are ``counted``, by default all open ones; other rows are skipped.
    """
    some, here = slice(first, first + TREES_AT_ONCE), slice(2 ** level - 1, 2 ** (level + 1) - 1)
    part = Forest(forest.feature[some], forest.cut[some], forest.value, forest.gain)
    wanted = part.feature[:, here] == OPEN if counted is None else counted[some, here]
    if level == 0 and measures is None and wanted.all():
        return cells_of(count_roots(blocks, range(first, first + len(wanted)), growth, codes), codes)
    rules, counts = part.rules(codes, level), wanted.sum(axis=1)
    size = 2 * SHARED
    slot = np.where(wanted, np.cumsum(wanted, axis=1) - 1, -1) * size
    sums = [np.zeros((len(codes.spread), n * size)) for n in counts]
    if measures is not None:
        for block, measure in zip(blocks, measures):
            columns = block.columns()
            for tree in np.flatnonzero(counts):
                node, length = look_up(slot[tree], rules.places(columns, tree)), counts[tree] * size
                inside = node >= 0
                rows = None if inside.all() else np.flatnonzero(inside)
                node, measured = (v if rows is None else look_up(v, rows) for v in (node, measure))
                for column, total in zip(columns, sums[tree]):
                    key = node + (column if rows is None else look_up(column, rows))
                    total += np.bincount(key, minlength=length)
                    total[SHARED:] += np.bincount(key, measured, length)[:-SHARED]
        return cells_of(sums, codes)
    # Few rows are in nodes that are counted, so these are found first, and those of several blocks are counted at once.
    columns = [np.concatenate([block.codes, block.label[:, None]], axis=1).T.copy() for block in blocks]
    for tree in np.flatnonzero(counts):
        held, often = [], []
        for k, block in enumerate(blocks):
            rows = led_to(block.tests(codes), part.feature[tree], part.cut[tree], wanted[tree], level, codes, len(block.label))
            if growth.bootstrap:
                times = look_up(TIMES, drawn(look_up(block.record, rows), first + tree))
                some = np.flatnonzero(times)
                rows = look_up(rows, some)
                often.append(look_up(times, some))
            held.append(columns[k].take(rows, axis=1, mode="wrap"))
            if k + 1 == len(blocks) or sum(h.shape[1] for h in held) >= BLOCK_ROWS:
                *own, label = np.concatenate(held, axis=1).astype(np.int64)
                times, own = np.concatenate(often) if often else None, np.stack(own)
                node = look_up(slot[tree], rules.places(own, tree)) + label * SHARED
                for column, total in zip(own, sums[tree]):
                    total += np.bincount(node + column, times, len(total))
                held, often = [], []
    return cells_of(sums, codes)


def grow(rows: DataFrame, forests: dict[int, Forest], prepared: dict[int, dict], growth: Growth, weights: Callable[[int], tuple[float, float] | None],
         worth: Callable[[np.ndarray], np.ndarray], splittable: Callable[[np.ndarray], np.ndarray], measure: Callable[[int, Block, Codes], np.ndarray] | None = None) -> None:
    """Grow the forests in place, all by one level in each pass over the blocks.

    ``weights`` are those of a run's classes, ``measure`` gives the numbers to explain, if
    not the classes.  ``worth`` is the value of nodes with the given sums, and
    ``splittable`` tells which of them may be split.

    Of two children only the one with fewer rows is counted.  The other one's counts are
    what remains of their parent's, which are kept where they were added up.  With a
    ``measure``, whose sums aren't exact, all are counted; as each run then has a single
    small tree, the tasks' sums are added up on the driver.
    """
    kept = np.uint32 if measure is None else np.float64
    fewer = {run: np.zeros(f.feature.shape, bool) for run, f in forests.items()} if measure is None else None
    for chosen in (fewer or {}).values():
        chosen[:, 0] = True
    above: DataFrame | None = None
    for level in range(growth.depth):
        opened = {run: f for run, f in forests.items() if (f.feature == OPEN).any()}
        if not opened:
            break
        sent = {run: Forest(f.feature, f.cut, np.empty(0), np.empty(0)) for run, f in opened.items()}
        here, last = slice(2 ** level - 1, 2 ** (level + 1) - 1), level + 1 == growth.depth

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for run, blocks in held_blocks(batches):
                if run not in sent:
                    continue
                codes = Codes(prepared[run])
                measures = None if measure is None else [measure(run, block, codes) for block in blocks]
                for first in range(0, len(sent[run].feature), TREES_AT_ONCE):
                    cells, sums = count_cells(blocks, sent[run], first, level, growth, codes, measures, fewer and fewer[run])
                    if len(cells):
                        yield pa.RecordBatch.from_arrays([pa.array([run], pa.int64()), pa.array([first], pa.int64()), pa.array([cells.tobytes()], pa.binary()), pa.array([sums.astype(kept).tobytes()], pa.binary())],
                                                         ["run_id", "first", "cells", "sums"])

        def split(table: pa.Table) -> pa.Table:
            run, first = (table.column(k)[0].as_py() for k in ("run_id", "first"))
            if run not in sent:
                return table.select(["run_id", "first"]).slice(0, 0).append_column("found", pa.array([], pa.binary())).append_column("sums", pa.array([], pa.binary()))
            own, some = prepared[run], slice(first, first + TREES_AT_ONCE)
            codes, feature = Codes(own), sent[run].feature[some]
            opened = feature[:, here] == OPEN
            counted = fewer[run][some, here] if fewer else opened
            added, parents = np.zeros(counted.sum() * 2 * codes.width), None
            for cells, sums in zip(table.column("cells"), table.column("sums")):
                if cells.is_valid:
                    added[np.frombuffer(cells.as_buffer(), np.uint32)] += np.frombuffer(sums.as_buffer(), kept)
                else:
                    parents = np.frombuffer(sums.as_buffer(), kept).reshape(-1, 2, codes.width)
            total = np.zeros((*opened.shape, 2, codes.width))
            total[counted] = added.reshape(-1, 2, codes.width)
            tree, place = np.nonzero(opened & ~counted)
            if len(tree):
                parted = feature[:, 2 ** (level - 1) - 1:2 ** level - 1] >= 0
                parent = (np.cumsum(parted) - 1).reshape(parted.shape)[tree, place // 2]
                total[tree, place] = parents[parent] - total[tree, place ^ 1]
            tree, place = np.nonzero(opened)
            total, node = total[tree, place], (first + tree) * feature.shape[1] + 2 ** level - 1 + place
            out, parted = [np.empty((0, 10))], []
            for low in range(0, len(node), 500):
                part = total[low:low + 500]
                reached = part[:, :, codes.first[0]:codes.first[0] + codes.bins[0]].sum(axis=2).any(axis=1)
                if reached.any():
                    out.append(growth.choose(node[low:low + 500][reached], part[reached], own, codes, weights(run)))
                    parted.append(part[reached][out[-1][:, 1] >= 0])
            kept_sums = np.concatenate(parted).astype(kept).tobytes() if parted and fewer and not last else b""
            return pa.table({"run_id": pa.array([run], pa.int64()), "first": pa.array([first], pa.int64()), "found": pa.array([np.concatenate(out).tobytes()], pa.binary()), "sums": pa.array([kept_sums], pa.binary())})

        sums = rows.mapInArrow(count, "run_id long, first long, cells binary, sums binary")
        if fewer:
            both = sums if above is None else sums.unionByName(above.select("run_id", "first", F.lit(None).cast("binary").alias("cells"), "sums"))
            groups = sum(-(-len(f.feature) // TREES_AT_ONCE) for f in opened.values())
            both = both.repartition(min(groups, rows.sparkSession.sparkContext.defaultParallelism), "run_id", "first")
            result = both.groupBy("run_id", "first").applyInArrow(split, "run_id long, first long, found binary, sums binary").persist(StorageLevel.MEMORY_AND_DISK)
            table = result.select("run_id", "found").toArrow()
            if above is not None:
                above.unpersist()
            above = result
        else:
            parts = sums.toArrow()
            table = pa.concat_tables([split(parts.filter(pc.equal(parts["run_id"], run))) for run in parts["run_id"].unique()])
        for run, found in zip(table.column("run_id").to_pylist(), table.column("found").to_pylist()):
            found, forest = np.frombuffer(found).reshape(-1, 10), forests[run]
            tree, node = np.divmod(found[:, 0].astype(np.int64), forest.feature.shape[1])
            feature, sides = found[:, 1].astype(np.int64), found[:, 4:].reshape(-1, 2, 3)
            forest.value[tree, node] = worth(sides.sum(axis=1))
            forest.feature[tree, node], forest.cut[tree, node] = feature, found[:, 2]
            parts = feature >= 0
            np.add.at(forest.gain, (tree[parts], feature[parts]), np.maximum(found[parts, 3], 0))
            for side in (0, 1):
                child, sums_of = 2 * node[parts] + 1 + side, sides[parts, side]
                forest.value[tree[parts], child] = worth(sums_of)
                if not last:
                    forest.feature[tree[parts], child] = np.where(splittable(sums_of), OPEN, LEAF)
            if fewer and not last:
                left, lesser = 2 * node[parts] + 1, sides[parts, 1, 0] < sides[parts, 0, 0]
                fewer[run][tree[parts], left + lesser] = (forest.feature[tree[parts], left] == OPEN) | (forest.feature[tree[parts], left + 1] == OPEN)
        for forest in opened.values():  # nodes that no row of a bootstrap sample reached
            forest.feature[:, :2 ** (level + 1) - 1][forest.feature[:, :2 ** (level + 1) - 1] == OPEN] = LEAF
    if above is not None:
        above.unpersist()


def fit_forests(rows: DataFrame, prepared: dict[int, dict], extra: bool, trees: int = 300, depth: int = 8, least: int = 2) -> dict[int, dict]:
    """Balanced forests on Gini impurity: with bootstrap samples and the best cuts, or ``extra`` random: all rows and random cuts."""
    growth = Growth(purity, depth, least, True, extra, not extra)
    forests = {run: Forest.planted(trees, depth, len(own["used"])) for run, own in prepared.items()}

    def share(sums: np.ndarray) -> np.ndarray:
        both = sums[:, 1] + sums[:, 2]
        return np.divide(sums[:, 2], both, out=np.zeros(len(sums)), where=both > 0)

    grow(rows, forests, prepared, growth, lambda run: prepared[run]["weights"], share, lambda s: (s[:, 0] >= 2 * least) & (s[:, 1] > 1e-9) & (s[:, 2] > 1e-9))
    out = {}
    for run, forest in forests.items():
        per_tree = forest.gain.sum(axis=1, keepdims=True)
        shares = np.divide(forest.gain, per_tree, out=np.zeros_like(forest.gain), where=per_tree > 0).mean(axis=0)
        out[run] = {**forest.nodes(prepared[run]["cuts"]), "importance": shares / (shares.sum() or 1)}
    return out


def fit_boosting(rows: DataFrame, prepared: dict[int, dict], rounds: int = 150, rate: float = 0.05, depth: int = 2) -> dict[int, dict]:
    """Boosted trees on log loss: the first tree fits the classes -1 and 1, each later one what the sum so far leaves.

    Each row carries its run's sum of trees, brought up to date every few rounds.
    """
    growth = Growth(explained, depth, 1)
    grown: dict[int, list[Forest]] = {run: [] for run in prepared}
    recent: dict[int, Forest | None] = dict.fromkeys(prepared)
    stored = 0

    def weight_from(start: int, count: int) -> np.ndarray:
        return np.array([rate if start + k else 1.0 for k in range(count)])

    def margin(block: Block, forest: Forest | None, start: int, codes: Codes) -> np.ndarray:
        if forest is None:
            return block.margin
        rules, values = forest.rules(codes, depth), weight_from(start, len(forest.value))[:, None] * forest.ends(depth)
        columns = block.columns()
        return sum((look_up(own, rules.places(columns, k)) for k, own in enumerate(values)), block.margin)

    def brought_up(batches, recent, stored):
        for batch in batches:
            new = [margin(block, recent[run], stored, Codes(prepared[run])).tobytes() for run, block in blocks_of(batch)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(new, pa.binary())], batch.schema.names)

    for k in range(rounds):
        def left_over(run: int, block: Block, codes: Codes, k=k, recent=dict(recent), stored=stored) -> np.ndarray:
            y = np.where(block.label == 1, 1.0, -1.0)
            return 4 * y / (1 + np.exp(2 * y * margin(block, recent[run], stored, codes))) if k else y

        trees = {run: Forest.planted(1, depth, len(own["used"])) for run, own in prepared.items()}
        grow(rows, trees, prepared, growth, lambda run: None, lambda s: np.divide(s[:, 1], s[:, 0], out=np.zeros(len(s)), where=s[:, 0] > 0), lambda s: s[:, 0] >= 2, left_over)
        for run, tree in trees.items():
            grown[run].append(tree)
            recent[run] = joined(grown[run][stored:])
        if k + 1 - stored == ROUNDS_KEPT and k + 1 < rounds:
            rows = rows.mapInArrow(partial(brought_up, recent=dict(recent), stored=stored), rows.schema).checkpoint()
            recent, stored = dict.fromkeys(prepared), k + 1
    out = {}
    for run, trees in grown.items():
        forest = joined(trees)
        gains = forest.gain.sum(axis=0)
        out[run] = {**forest.nodes(prepared[run]["cuts"]), "importance": gains / (gains.sum() or 1), "shares": weight_from(0, rounds)}
    return out


def joined(trees: list[Forest]) -> Forest:
    return Forest(*(np.concatenate([getattr(t, name) for t in trees]) for name in ("feature", "cut", "value", "gain")))
