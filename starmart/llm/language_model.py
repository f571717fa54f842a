"""An n-gram language model with Katz backoff, counted and evaluated over whole corpora.

Its symbols are the bytes of lower-cased words, each two words parted by a space,
and an end for each text. So every text has a probability, words never seen before
included, and the table of n-grams levels off while the corpus grows.

A seen n-gram has its Good-Turing discounted share of its context; an unseen one the
probability of the n-gram without its first symbol, times the backoff weight of the
context, which makes the 256 probabilities after every context sum to one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns, by_slice
from starmart.llm.storage import stored
from starmart.llm.textbytes import NOT_BLANK, Slice, find_words, lower, per_text, slices

ORDER = 5
#: Counts up to this one are discounted.
DISCOUNTED = 5
#: Entries of the model that a task holds at once, about 16 bytes each.
ENTRIES_AT_ONCE = 6_000_000


def _symbols(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """For each symbol to predict, in order, the last ORDER symbols as one number; and the bounds of the texts.

    Before the first symbol of a text stand zeros; the end is a zero too.
    """
    words = find_words(part, NOT_BLANK)
    first = words.bounds[:-1][words.counts > 0]
    keep = NOT_BLANK[part.data]
    spaces = np.delete(words.starts, first) - 1
    keep[spaces] = True
    data = lower(part.data)
    data[spaces] = 0x20
    bounds = np.concatenate(([0], np.cumsum(per_text(keep, part.offsets))))
    data = np.insert(data[keep], np.repeat(bounds[1:], ORDER), 0)  # an end, then what precedes the next text
    data = np.concatenate((np.zeros(ORDER - 1, np.uint8), data)).astype(np.int64)
    grams = np.zeros(len(data) - ORDER + 1, np.int64)
    for back in range(ORDER):
        grams |= data[ORDER - 1 - back:len(data) - back] << (8 * back)
    ends = np.arange(1, len(part) + 1)
    predicted = np.ones(len(grams), bool)
    after = bounds[1:] + (ends - 1) * ORDER  # places of the ends
    for pad in range(1, ORDER):
        predicted[after + pad] = False
    return grams[predicted], np.concatenate(([0], bounds[1:] + ends))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """(gram, n) of the longest n-grams of a table with a text column; shorter ones follow from them."""
    def run(batches):
        grams, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found = [np.unique(_symbols(p)[0], return_counts=True) for p in slices(batch.column("text"))]
            grams, at = np.unique(np.concatenate([grams, *(f[0] for f in found)]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, *(f[1] for f in found)]), len(grams)).astype(np.int64)
        if len(grams):
            yield from pa.table({"gram": grams, "n": counts}).to_batches(max_chunksize=100_000)

    return texts.select("text").mapInArrow(run, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def _discounts(counts: DataFrame) -> list[float]:
    """The factor for each count from 1 to DISCOUNTED, after Good and Turing."""
    having = {r.n: r.k for r in counts.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").agg(F.count("*").alias("k")).collect()}
    n = [having.get(r, 0) for r in range(DISCOUNTED + 2)]
    rest = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    factors = []
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest < 1 else 0
        factors.append(factor if 0 < factor < 1 else 1 - 0.5 / r)  # too few n-grams to tell: half a count less
    return factors


def discount(counts: DataFrame) -> Column:
    """What is left of the count n of each n-gram of a table."""
    factor = F.lit(1.0)
    for r, value in enumerate(_discounts(counts), 1):
        factor = F.when(F.col("n") == r, value).otherwise(factor)
    return factor * F.col("n")


def katz_table(texts: DataFrame) -> DataFrame:
    """The model as a stored table (length, gram, logp, backoff), in partitions by length.

    logp is the log10 probability of the gram's last symbol after the others; null for
    grams that are only contexts. backoff is the log10 weight of the gram as a context;
    null for grams that never are one.

    A context holds back one count more than its n-grams are discounted, so that
    something is left for unseen ones after every context.
    """
    longest = stored(count_ngrams(texts), "ngram-counts")
    table, lower_p = None, None
    for length in range(1, ORDER + 1):
        mask = (1 << 8 * length) - 1
        counts = longest.groupBy(F.col("gram").bitwiseAND(mask).alias("gram")).agg(F.sum("n").alias("n"))
        kept = discount(counts)
        context = F.shiftright("gram", 8)
        totals = counts.groupBy(context.alias("context")).agg(F.sum("n").alias("total"))
        p = counts.withColumn("context", context).join(totals, "context") \
            .select("gram", "context", (kept / (F.col("total") + 1)).alias("p"))
        if lower_p is None:
            p = p.withColumn("shorter", F.lit(1 / 256))
        else:
            shorter = lower_p.select(F.col("gram").alias("end"), F.col("p").alias("shorter"))
            p = p.withColumn("end", F.col("gram").bitwiseAND(mask >> 8)).join(shorter, "end").drop("end")
        p = stored(p, "ngram-shares")
        left = p.groupBy("context").agg((F.lit(1.0) - F.sum("p")).alias("own"), (F.lit(1.0) - F.sum("shorter")).alias("other"))
        weights = left.select(F.lit(length - 1).alias("length"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("logp"),
                              F.log10(F.col("own") / F.greatest("other", F.lit(1e-12))).alias("backoff"))
        grams = p.select(F.lit(length).alias("length"), "gram", F.log10("p").alias("logp"), F.lit(None).cast("double").alias("backoff"))
        table = weights.union(grams) if table is None else table.union(weights).union(grams)
        lower_p = p
    return stored(table.groupBy("length", "gram").agg(F.max("logp").alias("logp"), F.max("backoff").alias("backoff")),
                  "katz-model", partition_by="length")


class _Lookup:
    """Values by number: most are found at once in a table of slots, the others by search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.bits = np.uint64(64 - min(24, len(keys).bit_length() + 1))
        order = np.argsort(keys)
        self.keys, self.values = keys[order], values[order].astype(np.float32)
        self.slot_keys = np.full(1 << int(64 - self.bits), -1, np.int64)
        self.slot_values = np.zeros(len(self.slot_keys), np.float32)
        by_value = np.argsort(values, kind="stable")  # the likeliest last, so that they stay
        at = self._slots(keys[by_value])
        self.slot_keys[at], self.slot_values[at] = keys[by_value], values[by_value]
        written = self._slots(keys)
        self.complete = bool((self.slot_keys[written] == keys).all())

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.bits).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The values, NaN where there is none."""
        at = self._slots(keys)
        found = np.where(self.slot_keys[at] == keys, self.slot_values[at], np.nan)
        open_ = np.flatnonzero(np.isnan(found))
        if len(open_) and not self.complete:
            near = np.minimum(np.searchsorted(self.keys, keys[open_]), len(self.keys) - 1)
            found[open_] = np.where(self.keys[near] == keys[open_], self.values[near], np.nan)
        return found


class _Model:
    """The part of the model for symbols that follow some of the 256 bytes."""

    def __init__(self, rows: pa.Table, previous: np.ndarray):
        self.previous = previous
        self.p, self.backoff = {}, {}
        lengths = rows["length"].to_numpy()
        for name, lookups in (("logp", self.p), ("backoff", self.backoff)):
            values = rows[name].to_numpy()
            for length in range(ORDER + 1):
                at = np.flatnonzero((lengths == length) & ~np.isnan(values))
                if len(at):
                    lookups[length] = _Lookup(rows["gram"].to_numpy()[at], values[at])

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """The log10 probability of each last symbol; 0 for symbols after other bytes."""
        result = np.zeros(len(grams))
        open_ = np.flatnonzero(self.previous[grams >> 8 & 0xFF])
        for length in range(ORDER, 0, -1):
            gram = grams[open_] & ((1 << 8 * length) - 1)
            found = self.p[length].get(gram) if length in self.p else np.full(len(gram), np.nan)
            seen = ~np.isnan(found)
            result[open_[seen]] += found[seen]
            open_, gram = open_[~seen], gram[~seen]
            if not len(open_):
                return result
            if length - 1 in self.backoff:
                result[open_] += np.nan_to_num(self.backoff[length - 1].get(gram >> 8))
        result[open_] -= np.log10(256)
        return result


def _each_word(part: Slice) -> tuple[Slice, np.ndarray]:
    """The words of all texts, and an empty one after each text, as texts of their own; and the bounds of the texts."""
    words = find_words(part, NOT_BLANK)
    sizes = np.insert(words.ends - words.starts, words.bounds[1:], 0)
    return Slice(0, part.data[NOT_BLANK[part.data]], np.concatenate(([0], np.cumsum(sizes)))), words.bounds + np.arange(len(part) + 1)


def score_texts(docs: DataFrame, model: DataFrame, text: str = "text", entries_at_once: int = ENTRIES_AT_ONCE,
                by_word: bool = False, start: float = 0.0) -> DataFrame:
    """`docs` with score, the log10 probability of each text; a null text is only an end.

    With `by_word`, each word and the end of the text count as texts of their own, and
    `start` is added for each of them.

    What a symbol needs of the model depends on the byte before it. A model beyond
    `entries_at_once` is split by that byte, and the documents pass the parts in turn.
    """
    # In a gram that predicts, the byte before is the last but one; in a context, the last.
    before = {"logp": F.shiftright("gram", 8).bitwiseAND(0xFF), "backoff": F.col("gram").bitwiseAND(0xFF)}
    entries = None
    for name, byte in before.items():
        other = "backoff" if name == "logp" else "logp"
        rows = model.where(F.col(name).isNotNull()).withColumn(other, F.lit(None).cast("double")) \
            .withColumn("byte", F.when(F.col("length") > int(name == "logp"), byte)).select(*model.columns, "byte")
        entries = rows if entries is None else entries.union(rows)
    sizes = {r.byte: r.n for r in entries.where("byte is not null").groupBy("byte").agg(F.count("*").alias("n")).collect()}
    parts, room = [[]], entries_at_once
    for byte in range(256):
        if sizes.get(byte, 0) > room and parts[-1]:
            parts.append([])
            room = entries_at_once
        parts[-1].append(byte)
        room -= sizes.get(byte, 0)
    docs = docs.withColumn("score", F.lit(0.0))
    for part in parts:
        rows = entries.where(F.col("byte").isNull() | F.col("byte").isin(part)).drop("byte").toArrow()
        shared = docs.sparkSession.sparkContext.broadcast(_Model(rows, np.isin(np.arange(256), part)))

        def measure(texts: Slice, shared=shared, first=0.0 if part is not parts[0] else start) -> list[np.ndarray]:
            parts, of_text = _each_word(texts) if by_word else (texts, np.arange(len(texts) + 1))
            grams, bounds = _symbols(parts)
            return [per_text(shared.value.log10(grams), bounds[of_text]) + first * np.diff(of_text)]

        def compute(batch: pa.RecordBatch, measure=measure) -> list:
            return [pc.add(by_slice(batch.column(text), measure, [pa.float64()])[0], batch.column("score"))]

        docs = add_columns(docs, "score double", compute)
    return docs
