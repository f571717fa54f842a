"""Groups of spelling variants: words that differ by one letter, each led by its commonest form.

Two words with one letter inserted, deleted or replaced between them have nearly the
same letters: as binary vectors, with a place for the first `e`, one for the second
and so on, they differ in two places at most. The places are dealt over PARTS parts, of
which two words then share at least PARTS - 2. Each choice of so many parts, taken
with the half of the word that the change leaves alone, is a signature; Spark joins
words of equal signature and compares their spellings. No pair is missed.

Null words and texts count as none. Without words, the result is empty.
"""

from __future__ import annotations

import string
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.storage import stored

#: Parts that the places of letters are dealt over, and places in which two variants differ at most.
PARTS = 4
MAX_DIFFERENCES = 2
#: A word's form is at least so many times as frequent as the word.
FORM_RATIO = 2


def letter_runs(docs: DataFrame, min_letters: int = 1) -> DataFrame:
    """(doc_id, word) of each word of Latin letters in the texts, with A to Z in lower case."""
    text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(words).alias("word"))


def count_words(words: DataFrame, min_letters: int, min_count: int) -> DataFrame:
    """(word, n) of the words with enough letters and occurrences."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n")) \
        .where(F.col("n") >= min_count)


def variants(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) of all pairs of words that differ by one letter, both ways; `words` has `word` and `n`.

    Words have at least two letters; each comes once.
    """
    parts = words.select("word", "n", _parts(F.col("word")).alias("_parts"))
    signed = parts.select("word", "n", F.explode(_signatures(F.col("word"), F.col("_parts"))).alias("_signature"))
    other = signed.toDF("near", "near_n", "_signature")
    pairs = signed.join(other, "_signature").where(
        (F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.select("word", "n", "near", "near_n").distinct()
    return pairs.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_turned")).select(
        *(F.when(F.col("_turned"), F.col(back)).otherwise(F.col(name)).alias(name)
          for name, back in (("word", "near"), ("n", "near_n"), ("near", "word"), ("near_n", "n"))))


def _parts(word: Column) -> Column:
    """A hash of the letters that fall in each part."""
    letters = F.array_sort(F.split(word, ""))
    places = F.transform(letters, lambda letter, i: F.xxhash64(letter, i.cast("long") - F.array_position(letters, letter)))
    in_part = lambda place, part: F.pmod(place, F.lit(PARTS)) == part
    return F.aggregate(places, F.array(*[F.lit(0).cast("long")] * PARTS), lambda parts, place: F.transform(
        parts, lambda total, part: F.when(in_part(place, part), total.bitwiseXOR(place)).otherwise(total)))


def _signatures(word: Column, parts: Column) -> Column:
    signatures = []
    # A word meets words that are as long or longer as the shorter one, and shorter words as the longer one.
    for shorter in (F.length(word), F.length(word) - 1):
        half = F.floor(shorter / 2).cast("int")
        for end in (F.left(word, half), F.concat(F.lit("-"), F.right(word, half))):
            signatures += [F.xxhash64(shorter, end, F.lit(i), *(parts[part] for part in kept))
                           for i, kept in enumerate(combinations(range(PARTS), PARTS - MAX_DIFFERENCES))]
    return F.array_distinct(F.array(*signatures))


def group_spellings(words: DataFrame) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of each word.

    `form` is the commonest word one letter away, the first by code points of equally common
    ones, if it is FORM_RATIO times as frequent, else null; `root` the last of the forms of forms.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("word")))
    near = variants(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    common = -F.col("_best.rank") >= FORM_RATIO * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("_best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("_best.rank")).alias("form_n")), "spelling-forms")
    roots = last_forms(forms.where("form is not null").select("word", "form"))
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) of (word, form) links that never lead back; each pass doubles the links that a word has followed."""
    roots = forms.toDF("word", "root")
    while True:
        ahead = roots.toDF("root", "_next")
        roots = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "spelling-roots")
        moved = roots.where("_moved").limit(1).count()
        roots = roots.drop("_moved")
        if not moved:
            return roots
