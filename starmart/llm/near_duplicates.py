"""Groups documents whose texts are nearly equal.

Texts with equal words are put together first; the rest works on one document for
each distinct text. Its word shingles, weighted by how often they occur, give a
ProbMinHash signature: each shingle arrives at random registers in a Poisson
process whose rate is its weight, registers keep their first arrival, and a text is
done once no shingle can come earlier. A second signature, with all weights 1, finds
texts that differ mostly in how often they repeat a passage. Texts that agree in all
registers of a band are candidates, compared exactly by their sets of shingles, and
linked texts form groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.batches import add_columns, by_slice
from starmart.llm.storage import stored
from starmart.llm.textbytes import NORMALISED, Slice, Sums, find_words, lower, mix, window_starts, word_hashes
from starmart.operators.components import linked_components

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Of two texts with a similarity of 0.8, one pair in 20,000 agrees in no band.
BANDS = 25
ROWS = 5
#: In buckets of up to so many texts all pairs are compared; in others, every text with the leaders,
#: and then texts that are still in different groups.
ALL_PAIRS = 12
#: Texts whose sizes differ by less than about this factor are looked up together.
SIZE_STEP = 1.04
_SHINGLE_BITS = np.uint64(49)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _shingles(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles by text: text, shingle, occurrences; and two hashes of each text's words."""
    data = lower(part.data)
    words = find_words(part, NORMALISED, data)
    hashes = word_hashes(words, data)
    sums, counts = Sums(hashes), words.counts
    at = window_starts(words.bounds, SHINGLE_WORDS)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))  # all words of a short text are its only shingle
    text = np.concatenate((np.repeat(np.arange(len(part)), np.maximum(0, counts - SHINGLE_WORDS + 1)), short))
    values = np.concatenate((sums.windows(SHINGLE_WORDS)[at], sums.spans(words.bounds[short], words.bounds[short + 1])))
    keys, n = np.unique(text.astype(np.uint64) << _SHINGLE_BITS | values >> np.uint64(15), return_counts=True)
    whole = [s.spans(words.bounds[:-1], words.bounds[1:]) for s in (sums, Sums(mix(hashes + _STEP)))]
    return (keys >> _SHINGLE_BITS).astype(np.int64), keys & np.uint64((1 << 49) - 1), n, *whole


def signatures(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """The shingle that arrives first at each register of each text; `text` is sorted."""
    first = np.full(texts * registers, np.inf)
    holder = np.zeros(texts * registers, np.uint64)
    time, state = np.zeros(len(text)), mix(shingle + _STEP)
    turn = 0
    while len(text):
        state = mix(state + _STEP)
        time = time - np.log((state >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / weight
        state = mix(state + _STEP)
        register = text * registers + (state % np.uint64(registers)).astype(np.int64)
        early = np.flatnonzero(time < first[register])
        np.minimum.at(first, register[early], time[early])
        won = early[first[register[early]] == time[early]]
        holder[register[won]] = shingle[won]
        turn += 1
        if turn < 4 or turn % 4 == 0:
            active = np.flatnonzero(np.diff(text, prepend=-1))
            latest = first.reshape(texts, registers)[text[active]].max(1)
            open_ = time < np.repeat(latest, np.diff(np.append(active, len(text))))
            text, shingle, weight, time, state = (x[open_] for x in (text, shingle, weight, time, state))
    return holder.reshape(texts, registers)


def _bands(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """A hash of each band of each text's signature."""
    held = signatures(text, shingle, weight, texts, BANDS * ROWS).reshape(-1, ROWS)
    bands = np.tile(np.arange(BANDS, dtype=np.uint64), texts)
    for row in range(ROWS):
        bands = mix(bands * _STEP + held[:, row])
    return bands.view(np.int64).reshape(-1, BANDS)


def _signed(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(doc_id, words_a, words_b, bands): hashes of all words and of each band; no bands without words."""
    def measure(part: Slice) -> list:
        owner, shingle, n, *whole = _shingles(part)
        rows = list(_bands(owner, shingle, np.ones(len(n)), len(part)))
        # Without repeated shingles both signatures are the same.
        repeating = np.unique(owner[n > 1])
        at = np.flatnonzero(np.isin(owner, repeating))
        for text, more in zip(repeating, _bands(np.searchsorted(repeating, owner[at]), shingle[at], n[at], len(repeating))):
            rows[text] = np.union1d(rows[text], more)
        some = np.bincount(owner, minlength=len(part)) > 0
        return [*(w.view(np.int64) for w in whole), [r if s else [] for r, s in zip(rows, some)]]

    return add_columns(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")),
                       "words_a long, words_b long, bands array<long>",
                       lambda b: by_slice(b.column("text"), measure, [pa.int64(), pa.int64(), pa.list_(pa.int64())]),
                       drop=("text",))


def _shared_buckets(texts: DataFrame) -> DataFrame:
    """(bucket, rep, n): the texts of each bucket that holds more than one, and their number."""
    rows = stored(texts.select("rep", F.explode("bands").alias("bucket")), "bands")
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    return stored(rows.join(shared, "bucket"), "shared-bands")


def _candidates(rows: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of texts to compare first, a < b.

    In a large bucket every text is compared with two leaders: the one that shares most
    buckets with others, most likely the original of the copies, and the one of least id.
    """
    degree = rows.groupBy("rep").agg(F.sum("n").alias("degree"))
    small = rows.where(F.col("n") <= ALL_PAIRS).groupBy("bucket").agg(F.sort_array(F.collect_list("rep")).alias("reps"))
    pairs = small.select(F.explode("reps").alias("a"), "reps").select("a", F.explode("reps").alias("b")).where("a < b")
    large = rows.where(F.col("n") > ALL_PAIRS)
    leaders = stored(large.join(degree, "rep").groupBy("bucket").agg(
        F.max_by("rep", F.struct("degree", -F.col("rep"))).alias("central"), F.min("rep").alias("least")), "leaders")
    led = large.join(leaders, "bucket").select("rep", F.explode(F.array("central", "least")).alias("leader")) \
        .where("rep <> leader").select(F.least("rep", "leader").alias("a"), F.greatest("rep", "leader").alias("b"))
    return pairs.union(led).distinct()


def _shingle_sets(docs: DataFrame, wanted: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(rep, shingles): the distinct shingles of the wanted documents, as 32-bit hashes."""
    def sets(part: Slice) -> list:
        owner, shingle, *_ = _shingles(part)
        bounds = np.searchsorted(owner, np.arange(len(part) + 1))
        values = (shingle >> np.uint64(17)).astype(np.uint32).view(np.int32)
        return [[np.unique(values[a:b]) for a, b in zip(bounds, bounds[1:])]]

    texts = docs.select(F.col(doc_id).alias("rep"), F.col(text).alias("text"))
    return add_columns(texts, "shingles array<int>", lambda b: by_slice(b.column("text"), sets, [pa.list_(pa.int32())]),
                       drop=("text",)).join(wanted, "rep", "left_semi").dropDuplicates(["rep"])


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs whose shingle sets have at least the given Jaccard similarity."""
    def compare(batch: pa.RecordBatch) -> list:
        def jaccard(x: pa.Scalar, y: pa.Scalar) -> float:
            both = np.sort(np.concatenate((x.values.to_numpy(), y.values.to_numpy())))
            common = int((both[1:] == both[:-1]).sum())
            return common / max(1, len(both) - common)
        return [pa.array([jaccard(x, y) for x, y in zip(batch.column("set_a"), batch.column("set_b"))], pa.float64())]

    sides = pairs.join(sets.select(F.col("rep").alias("a"), F.col("shingles").alias("set_a")), "a") \
        .join(sets.select(F.col("rep").alias("b"), F.col("shingles").alias("set_b")), "b")
    return add_columns(sides, "similarity double", compare, drop=("set_a", "set_b")).where(F.col("similarity") >= similarity)


def _open(rows: DataFrame) -> DataFrame:
    """The rows (bucket, rep, group) of buckets that hold several groups, with the largest of those."""
    largest = rows.groupBy("bucket", "group").agg(F.count("*").alias("n")) \
        .groupBy("bucket").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
    return rows.join(largest.where("groups > 1").drop("groups"), "bucket")


def _across_groups(buckets: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Distinct pairs (a, b) of texts in different groups that may still be similar, a < b.

    They come from large buckets that hold several groups, often texts with a common
    passage. Ordered from the rarest, the first shingles of two similar texts have one
    in common: as many as a text may lack of the other, and one more. So only texts
    that share one of those are compared, and only if they are in different groups and
    enough shingles follow the first common one in both texts. How many follow in a text
    bounds the size of its partners, so texts meet by shingle and size: many texts of one
    template, too different to be similar, form no pairs.
    """
    named = buckets.where(F.col("n") > ALL_PAIRS).join(groups.withColumnRenamed("id", "rep"), "rep", "left") \
        .select("bucket", "rep", F.coalesce("component", "rep").alias("group"))
    texts = stored(_open(named).select("rep", "group").distinct(), "open-texts")
    rows = stored(sets.join(texts, "rep").select("rep", "group", F.size("shingles").alias("size"),
                                                 F.explode("shingles").alias("bucket")), "open-shingles")
    rank = F.row_number().over(Window.partitionBy("rep").orderBy("n", "bucket"))
    first = rows.join(rows.groupBy("bucket").agg(F.count("*").alias("n")), "bucket").withColumn("rank", rank) \
        .where((F.col("rank") <= F.col("size") - F.ceil(F.col("size") * similarity - 1e-6) + 1) & (F.col("n") > 1))
    rows = stored(_open(first.select("bucket", "rep", "group", "size", (F.col("size") - F.col("rank") + 1).alias("rest"))), "rare-shingles")
    share = similarity / (1 + similarity)

    def size_class(size: Column) -> Column:
        return F.floor(F.log(size) / float(np.log(SIZE_STEP)))

    # The larger text of a pair looks for smaller ones, and one of the two is outside the largest group.
    least, most = F.greatest(F.lit(1.0), F.col("size") * similarity - 1e-3), F.least("size", F.col("rest") / share - F.col("size") + 1e-3)
    smaller = rows.withColumn("class", size_class(F.col("size"))) \
        .select("bucket", "class", *(F.col(c).alias(f"other_{c}") for c in ("rep", "group", "size", "rest", "largest")))
    larger = rows.where(most >= least).withColumn("class", F.explode(F.sequence(size_class(least), size_class(most))))
    alike = F.least("rest", "other_rest") >= (F.col("size") + F.col("other_size")) * share - 1e-6
    pairs = [x.join(y, ["bucket", "class"]) for x, y in (
        (larger.where("group <> largest"), smaller), (larger.where("group = largest"), smaller.where("other_group <> other_largest")))]
    return pairs[0].union(pairs[1]).where((F.col("group") != F.col("other_group")) & alike) \
        .select(F.least("rep", "other_rep").alias("a"), F.greatest("rep", "other_rep").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, group_id): each document's group, named by its least id.

    Texts with the same words, in order, are one text. Documents without words, and with
    them null and empty texts, are groups of their own; rows without an id are left out,
    and repeated ids are one document with the group of the least of its texts.
    """
    signed = stored(_signed(docs.where(F.col(doc_id).isNotNull()), doc_id, text), "signatures")
    texts = stored(signed.where(F.size("bands") > 0).groupBy("words_a", "words_b")
                   .agg(F.min("doc_id").alias("rep"), F.any_value("bands").alias("bands")), "texts")
    buckets = _shared_buckets(texts)
    sets = stored(_shingle_sets(docs, buckets.select("rep").distinct(), doc_id, text), "shingles")
    links = _similar(stored(_candidates(buckets), "candidates"), sets, similarity)
    groups = stored(linked_components(links.select("a", "b")), "groups")
    across = _across_groups(buckets, groups, sets, similarity)
    added = stored(_similar(stored(across, "candidates-across"), sets, similarity), "links-across")
    groups = linked_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).union(added.select("a", "b")))
    named = stored(texts.select("words_a", "words_b", F.col("rep").alias("id")).join(groups, "id", "left")
                   .select("words_a", "words_b", F.coalesce("component", "id").alias("group_id")), "text-groups")
    found = signed.select("doc_id", "words_a", "words_b", F.size("bands").alias("n")).join(named, ["words_a", "words_b"], "left")
    return found.select("doc_id", F.when(F.col("n") > 0, F.col("group_id")).otherwise(F.col("doc_id")).alias("group_id")) \
        .groupBy("doc_id").agg(F.min("group_id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         similarity: float = SIMILARITY) -> DataFrame:
    """`docs` with one document of each group, that of the least id; rows without an id stay."""
    copies = near_duplicate_groups(docs, doc_id, text, similarity).where("group_id <> doc_id") \
        .select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, F.col(doc_id) == F.col("_copy"), "left_anti")
