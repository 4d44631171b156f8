"""Group the spelling variants of a corpus's words: each rare form points to the common word one edit away.

Words that differ by one letter are found by permuterm rotations.  A word is closed by an end mark and written in
all its rotations.  The rotation that starts behind an edited letter ends in that letter, so all words that differ
only there share everything before it: they stand side by side once the rotations are sorted, and the word that
lacks the letter is itself the shared part.  One sorted scan of these short groups finds every replacement,
insertion and deletion.

A group has at most one word per letter of the alphabet.  The scan keeps the number of neighbours and the most
frequent one, so pairs are never written out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.stored import stored

#: Runs of these are words: letters of ASCII and of the Latin-1 supplement.
WORD = "[A-Za-zÀ-ÿ]+"
#: Closes a word; it is no letter.
END = "$"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """Return (doc_id, word) for every word of every row of ``docs`` (doc_id, text), A-Z lower-cased."""
    found = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(WORD), F.lit(0))).alias("word"))
    return found.withColumn("word", F.translate("word", UPPER, LOWER))


def count_words(words: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """Return (word, n) for the words of ``min_length`` letters and more that occur ``min_count`` times and more."""
    return words.where(F.length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _rotations(words: DataFrame) -> DataFrame:
    """All rotations of (word, n), cut before the edited letter: shared, letter, first.

    ``letter`` is null for the rotation of the whole word, to which other words add a letter.  Deleting any of
    several equal letters in a row gives the same word; ``first`` marks the one that counts.
    """
    place, word = F.col("place"), F.col("word")
    letter = word.substr(place, F.lit(1))
    placed = words.select("word", "n", F.explode(F.sequence(F.lit(1), F.length("word") + 1)).alias("place"))
    head = word.substr(F.lit(1), place - 1)
    tail = lambda start: F.concat(word.substr(start, F.length("word")), F.lit(END), head)
    whole = placed.select("word", "n", tail(place).alias("shared"), F.lit(None).cast("string").alias("letter"), F.lit(False).alias("first"))
    first = (place == 1) | (word.substr(place - 1, F.lit(1)) != letter)
    return placed.where(place <= F.length("word")).select("word", "n", tail(place + 1).alias("shared"), letter.alias("letter"), first.alias("first")).unionByName(whole)


def near_words(words: DataFrame) -> DataFrame:
    """Return (word, n, n_near, form, form_n) for every row of ``words`` (word, n), each word once.

    ``n_near`` counts the words that differ by exactly one inserted, deleted or replaced letter; ``form`` is the most
    frequent of them, of equally frequent ones the first in code-point order, and null if there is none.
    """
    group = Window.partitionBy("shared")
    # the word itself is left out of its group by looking at what comes before and after it
    ordered = group.orderBy("letter")
    before, after = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(1, Window.unboundedFollowing)
    own = F.struct((-F.col("n")).alias("rank"), F.col("word").alias("form"))
    edited, whole = F.col("letter").isNotNull(), F.col("letter").isNull()
    shorter = F.max(F.when(whole, own)).over(group)
    replaced = F.least(F.min(F.when(edited, own)).over(before), F.min(F.when(edited, own)).over(after))
    n_near = F.when(whole, F.count(F.when(F.col("first"), 1)).over(group)).otherwise(F.count("letter").over(group) - 1 + F.when(F.col("first") & shorter.isNotNull(), 1).otherwise(0))
    best = F.when(whole, F.min(F.when(F.col("first"), own)).over(group)).otherwise(F.least(replaced, F.when(F.col("first"), shorter)))
    found = _rotations(words).select("word", "n", n_near.alias("n_near"), best.alias("best"))
    found = found.groupBy("word", "n").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
    return found.select("word", "n", "n_near", "best.form", (-F.col("best.rank")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form, (word, root).

    Every form is more frequent than its word, so there are no circles, and each round doubles the distance.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return steps


def group_spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Return (word, form, root, n, n_near, form_n) for every row of ``words`` (word, n), each word once.

    ``form`` is the word's most frequent neighbour (see :func:`near_words`) if that is at least ``times`` as frequent
    as the word, else null.  ``root`` follows forms to the last one; words that share a root are variants of it,
    and a word without a form is its own.  Rows without a word are left out; other columns are ignored.
    """
    words = stored(words.where("word IS NOT NULL").select("word", F.col("n").cast("long").alias("n")), "words")
    is_variant: Column = F.col("form_n") >= times * F.col("n")
    found = near_words(words).withColumn("variant", F.coalesce(is_variant, F.lit(False)))
    found = stored(found.withColumns({c: F.when(F.col("variant"), F.col(c)) for c in ("form", "form_n")}), "near")
    roots = _roots(found.where("variant").select("word", "form"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
