"""Removes long passages that occur earlier in the corpus.

A window of `length` items (bytes or words) is repeated if an equal one starts
earlier. All suffixes of all texts take part, but most never leave their task:

1. Sampled suffixes: of each window, the phrase with the least hash is its anchor.
   Equal windows have equal anchors, so windows whose anchor occurs once are unique.
2. Names: neighbouring windows with the same anchor form a block, named by the hash
   of its content. Of equal blocks all but the earliest are repeated as a whole.
3. Remaining suffixes: where different blocks share their core, what all of their
   windows hold, they are cut into smaller ones and named again, down to single windows.

Equal blocks are reduced to the earliest of each task before the shuffle, so that a
passage that many documents share sends few rows for each task. What an earlier
step rules out reaches later ones as bit sets of fixed size; when a large corpus
fills them they rule out less, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns
from starmart.llm.storage import stored
from starmart.llm.textbytes import (NOT_BLANK, Slice, Sums, byte_sums, covered, find_words, mix, slices, window_starts,
                                    word_hashes)

#: Size of the bit sets: 2**27 bits are 16 MB.
FILTER_BITS = 27
_MASK = np.uint64((1 << FILTER_BITS) - 1)
#: Cores and anchors are told apart by 40 bits while they are counted.
_CORE = np.uint64((1 << 40) - 1)
_PLACE_BITS = np.uint64(24)
#: Blocks that a task compares at once, about 100 bytes each with what comparing them takes.
BLOCKS_AT_ONCE = 1_000_000


@dataclass(frozen=True)
class Repeats:
    """What counts as repeated: windows of `length` words or bytes, found by phrases of `phrase` items.

    With within_text, an earlier start in the same text counts as well.
    """

    length: int
    phrase: int
    words: bool
    within_text: bool

    @property
    def sizes(self) -> tuple[int, ...]:
        """Windows in a block, step by step: at first all that an anchor can have, at last one."""
        return self.length - self.phrase + 1, 12, 1


BYTE_STRINGS = Repeats(length=100, phrase=28, words=False, within_text=True)
WORD_PASSAGES = Repeats(length=50, phrase=8, words=True, within_text=False)


class Anchors:
    """The windows of a slice, each with the place of its anchor."""

    def __init__(self, part: Slice, kind: Repeats):
        if kind.words:
            words = find_words(part, NOT_BLANK)
            self.bounds, self.sums = words.bounds, Sums(word_hashes(words, part.data))
        else:
            self.bounds, self.sums = part.offsets, byte_sums(part.data)
        self.length = kind.length
        self.windows = window_starts(self.bounds, kind.length)
        self.phrases = self.sums.windows(kind.phrase)
        if not len(self.windows):
            self.anchor = self.windows
            return
        low = np.uint64((1 << int(_PLACE_BITS)) - 1)
        least = (self.phrases & ~low) | (np.arange(len(self.phrases), dtype=np.uint64) & low)
        wide, width = 1, kind.length - kind.phrase + 1
        while 2 * wide <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if wide < width:
            least = np.minimum(least[:wide - width], least[width - wide:])
        place = (least[self.windows] & low).astype(np.int64)
        self.anchor = self.windows + ((place - self.windows) & int(low))

    def blocks(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks of at most `size` windows: where each starts and ends in the list of windows; the block of each window."""
        step = (self.anchor - self.windows) // size
        new = np.ones(len(step), bool)
        new[1:] = (self.anchor[1:] != self.anchor[:-1]) | (step[1:] != step[:-1]) | (self.windows[1:] != self.windows[:-1] + 1)
        firsts = np.flatnonzero(new)
        return firsts, np.append(firsts[1:], len(step)), np.cumsum(new) - 1

    def cores(self, firsts: np.ndarray, size: int) -> np.ndarray:
        """Hashes of what all windows of a full block have in common; a block whose core occurs once is unique."""
        anchor = self.anchor[firsts]
        start = anchor - (anchor - self.windows[firsts]) // size * size
        return self.sums.spans(start, start - size + 1 + self.length) & _CORE

    def describe(self, firsts: np.ndarray, stops: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
        """Content, own hash, id, place of the first window and number of windows of each block."""
        start, end = self.windows[firsts], self.windows[stops - 1] + self.length
        text = np.searchsorted(self.bounds, start, "right") - 1
        place = start - self.bounds[text]
        content = self.sums.spans(start, end)
        own = mix(content ^ mix(ids[text].view(np.uint64) + place.astype(np.uint64))) & _MASK
        return {"content": content.view(np.int64), "own": own.astype(np.int32), "doc_id": ids[text], "place": place,
                "n": stops - firsts}


def _has(bits: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (bits[values >> 3] >> (values & 7).astype(np.uint8)) & 1 > 0


def _bit_set(values: DataFrame) -> np.ndarray:
    """The set of all values of an int column `bit`, of fixed size."""
    rows = values.select((F.col("bit").cast("long") + 1).alias("bit")) \
        .select("bit", F.bitmap_bucket_number("bit").alias("part")).repartition("part").groupBy("part") \
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for row in rows:
        at = (row.part - 1) * len(row.bits)
        bits[at:at + len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def _parts(batches: Iterator[pa.RecordBatch], kind: Repeats) -> Iterator[tuple[Anchors, np.ndarray]]:
    for batch in batches:
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
        for part in slices(batch.column("text")):
            anchors = Anchors(part, kind)
            if len(anchors.windows):
                yield anchors, ids[part.first_row:part.first_row + len(part)]


def _recurring_anchors(docs: DataFrame, kind: Repeats) -> np.ndarray:
    """The anchors that occur at more than one place."""
    def run(batches):
        for anchors, ids in _parts(batches, kind):
            places = anchors.anchor[anchors.blocks(kind.sizes[0])[0]]
            yield pa.RecordBatch.from_arrays([pa.array((anchors.phrases[places] & _CORE).view(np.int64))],
                                             names=["anchor"])

    counted = docs.mapInArrow(run, "anchor long").groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    return _bit_set(counted.select(F.col("anchor").bitwiseAND(int(_MASK)).alias("bit")))


def _joined(rows: dict[str, np.ndarray]) -> pa.Table:
    """Blocks known to be repeated, neighbours made one, and dealt out evenly rather than by content."""
    order = np.lexsort((rows["place"], rows["doc_id"]))
    doc, place, n = (rows[name][order] for name in ("doc_id", "place", "n"))
    new = np.ones(len(order), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (place[1:] != place[:-1] + n[:-1])
    firsts = np.flatnonzero(new)
    return pa.table({name: values[order][firsts] for name, values in rows.items()} | {
        "n": np.add.reduceat(n, firsts) if len(firsts) else n, "known": np.ones(len(firsts), bool),
        "content": mix(doc[firsts].view(np.uint64) + place[firsts].astype(np.uint64)).view(np.int64)})


def _compared(found: Iterator[dict[str, np.ndarray]], kind: Repeats, at_once: int = BLOCKS_AT_ONCE) -> Iterator[pa.Table]:
    """The blocks of a task; those that repeat an earlier one of the task are marked as known and joined.

    They are compared whenever `at_once` have come, so that memory does not grow with the
    task's texts. The first block of each content stays for the next comparison while there is room.
    """
    held, n = [], 0
    for rows in found:
        held.append(rows)
        n += len(rows["content"])
        if n > at_once:
            first, known = _first_and_known(held, kind)
            yield _joined(known)
            held, n = [first], len(first["content"])
            if n > at_once // 2:
                yield _unknown(first)
                held, n = [], 0
    if held:
        first, known = _first_and_known(held, kind)
        yield _unknown(first)
        yield _joined(known)


def _unknown(rows: dict[str, np.ndarray]) -> pa.Table:
    return pa.table(rows | {"known": np.zeros(len(rows["content"]), bool)})


def _first_and_known(found: list[dict[str, np.ndarray]], kind: Repeats) -> tuple[dict[str, np.ndarray], dict[str, np.ndarray]]:
    """Blocks without an earlier one of the same content, and the others."""
    rows = {name: np.concatenate([f[name] for f in found]) for name in found[0]}
    order = np.lexsort((rows["place"], rows["doc_id"], rows["content"]))
    new = np.ones(len(order), bool)
    content, doc, place = (rows[name][order] for name in ("content", "doc_id", "place"))
    new[1:] = content[1:] != content[:-1]
    lead = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    known = doc != doc[lead]
    if kind.within_text:
        known |= place != place[lead]
    return tuple({name: values[order[which]] for name, values in rows.items()} for which in (~known, known))


def _named_blocks(docs: DataFrame, kind: Repeats, step: int, cores: np.ndarray, unique: np.ndarray | None) -> DataFrame:
    """Blocks of one step that may be repeated, with whether they are (repeated).

    Only blocks with one of the `cores` are looked at, within blocks of the step before
    that were the first of their content (`unique`).
    """
    size, parent_size = kind.sizes[step], kind.sizes[max(0, step - 1)]

    def candidates(batches):
        for anchors, ids in _parts(batches, kind):
            firsts, stops, parent = anchors.blocks(parent_size)
            open_ = _has(cores, anchors.cores(firsts, parent_size) & _MASK)
            if unique is not None:
                at = np.flatnonzero(open_)
                open_[at] = _has(unique, anchors.describe(firsts[at], stops[at], ids)["own"])
            if step:
                firsts, stops, _ = anchors.blocks(size)
                open_ = open_[parent[firsts]]
            firsts, stops = firsts[open_], stops[open_]
            rows = {"core": anchors.cores(firsts, size).view(np.int64), **anchors.describe(firsts, stops, ids)}
            if size == 1:  # no further step asks for these
                rows |= {"core": np.zeros(len(firsts), np.int64), "own": np.zeros(len(firsts), np.int32)}
            yield rows

    def run(batches):
        for table in _compared(candidates(batches), kind):
            yield from table.to_batches(max_chunksize=100_000)

    blocks = docs.mapInArrow(run, "core long, content long, own int, doc_id long, place long, n long, known boolean")
    order = ["doc_id", "place"] if kind.within_text else ["doc_id"]
    earlier = F.rank().over(Window.partitionBy("known", "content").orderBy(*order)) > 1
    return blocks.withColumn("repeated", F.col("known") | earlier).select("core", "own", "doc_id", "place", "n", "repeated")


def repeated_spans(docs: DataFrame, kind: Repeats) -> DataFrame:
    """(doc_id, spans): start and end, in items, of repeated windows of the documents that have any.

    `docs` has doc_id and text. Null texts are empty and rows without an id are left
    out. Rows with the same id count as one document and share their spans.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    cores, unique, spans = _recurring_anchors(docs, kind), None, None
    for step in range(len(kind.sizes)):
        blocks = stored(_named_blocks(docs, kind, step, cores, unique), "repeats")
        found = blocks.where("repeated").select("doc_id", F.struct(
            F.col("place").alias("start"), (F.col("place") + F.col("n") - 1 + kind.length).alias("end")).alias("span"))
        spans = found if spans is None else spans.union(found)
        if step + 1 < len(kind.sizes):
            left = blocks.where("not repeated")
            cores = _bit_set(left.groupBy("core").agg(F.count("*").alias("n")).where("n > 1")
                             .select(F.col("core").bitwiseAND(int(_MASK)).alias("bit")))
            unique = _bit_set(left.select(F.col("own").alias("bit")))
    return spans.groupBy("doc_id").agg(F.collect_list("span").alias("spans"))


def _kept(part: Slice, kind: Repeats, spans: list) -> tuple[np.ndarray, np.ndarray, object]:
    """Which items of a slice lie in their text's spans; the texts' bounds; the words, if items are words."""
    words = find_words(part, NOT_BLANK) if kind.words else None
    bounds = words.bounds if kind.words else part.offsets
    starts, ends = [], []
    for text, own in enumerate(spans):
        if len(own):
            low, high = bounds[text], bounds[text + 1]
            starts.append(np.minimum(own[:, 0] + low, high))
            ends.append(np.minimum(own[:, 1] + low, high))
    none = [np.zeros(0, np.int64)]
    return covered(int(bounds[-1]), np.concatenate(starts or none), np.concatenate(ends or none)), bounds, words


def remove_repeats(docs: DataFrame, kind: Repeats) -> DataFrame:
    """`docs` with text, n_items, n_removed and n_spans: what is left after cutting all repeated windows.

    Items are bytes or words; kept words are joined by one space. kept (binary) has the
    remaining bytes, which need not be valid text when bytes are cut.
    """
    spans = repeated_spans(docs, kind).withColumnRenamed("doc_id", "_id")
    joined = docs.join(spans, F.col("doc_id") == F.col("_id"), "left").drop("_id")

    def compute(batch: pa.RecordBatch) -> list:
        column = batch.column("spans")
        flat = column.flatten()
        pairs = np.stack([flat.field(i).to_numpy(zero_copy_only=False) for i in (0, 1)], 1) if len(flat) else np.zeros((0, 2), np.int64)
        sizes = np.array([len(x) if x is not None and x.is_valid else 0 for x in column], np.int64)
        at = np.concatenate(([0], np.cumsum(sizes)))
        out = [[], [], [], []]
        for part in slices(batch.column("text")):
            own = [pairs[at[r]:at[r + 1]] for r in range(part.first_row, part.first_row + len(part))]
            cut, bounds, words = _kept(part, kind, own)
            for low, high in zip(bounds, bounds[1:]):
                gone = cut[low:high]
                if kind.words:
                    left = np.flatnonzero(~gone) + low
                    text = b" ".join([part.data[s:e].tobytes() for s, e in zip(words.starts[left], words.ends[left])])
                else:
                    text = part.data[low:high][~gone].tobytes()
                runs = int((gone[1:] & ~gone[:-1]).sum() + gone[0]) if len(gone) else 0
                for values, value in zip(out, (text, high - low, gone.sum(), runs)):
                    values.append(value)
        return [pa.array(out[0], pa.binary()), *(pa.array(x, pa.int64()) for x in out[1:])]

    return add_columns(joined, "kept binary, n_items long, n_removed long, n_spans long", compute, drop=("spans",))
