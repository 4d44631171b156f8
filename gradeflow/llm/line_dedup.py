"""Delete later copies of repeated line runs, found with a suffix array over line ids.

Every line gets an id, and a document is the sequence of its line ids.  The suffix array of all sequences is
built by prefix doubling: round k ranks the runs of 2^k lines by the pair of ranks of their halves, so after a
few rounds any two runs of equal length can be compared by two ranks each.  Suffixes whose run occurs nowhere
else drop out of each round, which leaves little to rank.  Suffixes with equal ranks are the intervals of the
array with at least that common prefix: the occurrences of one repeated run.  The first occurrence stays, the
lines of the others go.

Runs count from a number of words on.  It is enough to look at the shortest runs with so many words, once from
every line onwards and once backwards: together they cover every longer repeated run.

All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gradeflow.llm.stored import partitions, shipped, stored

#: Repeated runs with fewer words stay: names, dates, headings and short notices repeat in good texts.
MIN_WORDS = 50
_DOC = ["doc_id", "digest"]


def _ranks(runs: DataFrame, by: list[str], name: str) -> DataFrame:
    """Rank the distinct values of ``by`` that occur more than once, in their order.

    Values are counted before they are sorted over the cluster, so a value's many occurrences never meet in
    one task.  The ranks are written down, because they must not change if a task runs again.
    """
    repeated = runs.groupBy(*by).agg(F.count("*").alias("_n")).where("_n > 1").drop("_n")
    ordered = repeated.repartitionByRange(partitions(runs.sparkSession), *by).sortWithinPartitions(*by)
    return stored(ordered.withColumn(name, F.monotonically_increasing_id()), "ranks")


def _shortest_runs(lines: DataFrame, min_words: int) -> DataFrame:
    """(document, start, end) of the shortest runs of repeated lines with ``min_words`` words, from and to each line."""
    stretch = Window.partitionBy(*_DOC).orderBy("pos")
    lines = lines.withColumn("stretch", F.col("pos") - F.row_number().over(stretch))
    upto = F.sum("words").over(Window.partitionBy(*_DOC, "stretch").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0))
    last = F.lead("pos").over(Window.partitionBy(*_DOC, "stretch").orderBy("pos")).isNull()
    lines = lines.select(*_DOC, "stretch", "pos", "words", upto.alias("upto"), last.alias("last"))
    # borders between lines, with the number of words before them
    here = F.struct("pos", (F.col("upto") - F.col("words")).alias("before"))
    after = F.struct((F.col("pos") + 1).alias("pos"), F.col("upto").alias("before"))
    borders = lines.select(*_DOC, "stretch", F.explode(F.when(F.col("last"), F.array(here, after)).otherwise(F.array(here))).alias("b")).select(*_DOC, "stretch", "b.*")
    within = Window.partitionBy(*_DOC, "stretch")
    far = (Window.unboundedPreceding, -min_words)
    runs = borders.select(
        *_DOC,
        "pos",
        F.min("pos").over(within.orderBy(F.desc("before")).rangeBetween(*far)).alias("end"),
        F.max("pos").over(within.orderBy("before").rangeBetween(*far)).alias("start"),
    )
    both = F.explode(F.array(F.struct(F.col("pos").alias("start"), "end"), F.struct("start", F.col("pos").alias("end"))))
    return runs.select(*_DOC, both.alias("run")).select(*_DOC, "run.*").where("start IS NOT NULL AND end IS NOT NULL").distinct()


def repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return (doc_id, digest, gone): per document and text digest the numbers of the lines to delete, from 0."""
    texts = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("digest"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = stored(texts.select(*_DOC, F.col("pos").cast("long").alias("pos"), F.xxhash64("line").alias("line"), F.regexp_count("line", F.lit(r"\S+")).cast("long").alias("words")), "lines")
    ranked = stored(lines.join(_ranks(lines, ["line"], "r0"), "line").drop("line").distinct(), "lines")
    runs = stored(_shortest_runs(ranked, min_words), "runs")
    longest = runs.agg(F.max(F.col("end") - F.col("start"))).first()[0] or 1
    level = 0
    while 2 ** (level + 1) <= longest:
        half, name = f"r{level}", f"r{level + 1}"
        next_half = F.max(half).over(Window.partitionBy(*_DOC).orderBy("pos").rangeBetween(2**level, 2**level))
        pairs = stored(ranked.withColumn("next", next_half), "pairs")
        ranks = _ranks(pairs.where(f"{half} IS NOT NULL AND next IS NOT NULL"), [half, "next"], name)
        ranked = pairs.join(ranks, [half, "next"], "left").drop("next")
        level += 1
    ranked = stored(ranked.select(*_DOC, "pos", F.array(*[f"r{k}" for k in range(level + 1)]).alias("ranks")), "suffixes")
    # a run is known by its length and the ranks of its first and last 2^k lines
    k = F.floor(F.log2((F.col("end") - F.col("start")).cast("double")) + 1e-9).cast("int")
    runs = runs.select("*", k.alias("k")).withColumn("tail", F.col("end") - F.pow(F.lit(2.0), F.col("k")).cast("long"))

    def rank_at(place: str, name: str) -> DataFrame:
        return ranked.select(*_DOC, F.col("pos").alias(place), F.col("ranks").alias(name))

    runs = runs.join(rank_at("start", "a"), [*_DOC, "start"]).join(rank_at("tail", "b"), [*_DOC, "tail"])
    runs = runs.select(*_DOC, "start", "end", (F.col("end") - F.col("start")).alias("length"), F.get("a", F.col("k")).alias("a"), F.get("b", F.col("k")).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    same = ["length", "a", "b"]
    runs = stored(runs, "runs")
    firsts = runs.groupBy(*same).agg(F.min(F.struct(*_DOC, "start")).alias("first"), F.count("*").alias("n")).where("n > 1")
    firsts = stored(firsts, "firsts")  # so that Spark can split a run with very many copies over tasks
    later = runs.join(firsts, same).where(F.struct(*_DOC, "start") != F.col("first"))
    # a copy that overlaps the first occurrence loses only what lies beyond it
    own = (F.col("first.doc_id") == F.col("doc_id")) & (F.col("first.digest") == F.col("digest"))
    start = F.when(own, F.greatest("start", F.col("first.start") + F.col("length"))).otherwise(F.col("start"))
    gone = later.select(*_DOC, F.explode(F.sequence(start, F.col("end") - 1)).alias("pos"))
    return gone.groupBy(*_DOC).agg(F.collect_set(F.col("pos").cast("int")).alias("gone"))


def _without(text: Column, gone: Column) -> Column:
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")


def delete_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Return ``docs`` with later copies of repeated line runs cut from ``text``, and the new column ``lines_deleted``.

    Runs with at least ``min_words`` words (parts between white space) that occur earlier, by doc_id and line,
    lose their lines.  Rows equal in doc_id and text count as one document.  Rows without a doc_id or text
    stay as they are, with 0 deleted lines; a document made of copies only gets an empty text.  Other columns
    stay; one named ``lines_deleted`` is replaced.
    """
    gone = stored(repeated_lines(docs, min_words).select(F.col("doc_id").alias("_doc"), F.col("digest").alias("_digest"), F.col("gone").alias("_gone")), "gone")
    joined = docs.join(shipped(gone, "2 + size(_gone)"), (F.col("doc_id") == F.col("_doc")) & (F.xxhash64("text") == F.col("_digest")), "left")
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_gone")))
    return joined.withColumns({"text": text, "lines_deleted": F.coalesce(F.size("_gone"), F.lit(0))}).drop("_doc", "_digest", "_gone")
