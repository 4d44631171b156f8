"""Language identification that weighs the text against what surrounds it.

The posterior of a language is the product of four pieces of evidence:

- the likelihood of the text's letter triples under the language,
- how often texts of that language carry the declared language they carry (markup may be wrong),
- the share of the language among texts with the same address suffix, and
- its share on the same registered domain and host, each level smoothed towards the one above it.

Shares and reliabilities are sums over the whole input, weighted by what the texts alone say.  One more class,
in which every triple is equally likely, stands for text in no known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.stored import stored
from gradeflow.llm.words import text_slices

#: Labelled texts the triple model is fitted on, those with the smallest hash of their id.
TRAINING_ROWS = 3000
#: Texts of a level count as much as this many of its own when a level below is smoothed.
SMOOTHING = 20.0
MIN_POSTERIOR = 0.5
NONE = "und"
_TRIPLES = 1 << 16

#: Letters as they are in lower case, every character outside ASCII, and a space for the rest.
_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[97:123] = _LETTERS[65:91] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def _triples(data: np.ndarray) -> np.ndarray:
    """A number below 65536 for the triple of letters from every byte on; 0 where there is only space."""
    a = _LETTERS[data].astype(np.uint32)
    if len(a) < 3:
        return np.zeros(0, np.uint16)
    code = (a[:-2] * 5881 + a[1:-1] * 277 + a[2:]) & (_TRIPLES - 1)
    code[(a[:-2] == 32) & (a[1:-1] == 32)] = 0
    return code.astype(np.uint16)


class TripleModel:
    """Log probabilities of letter triples, one column per language and a last one for no language."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages = [*languages, NONE]
        self.logs = logs

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Per text the log likelihood of every class, and the number of triples with a letter."""
        scores = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts), np.int64)
        for first, end, data, offsets in text_slices(texts):
            code = _triples(data)
            # triples that reach into the next text do not count
            low = np.minimum(offsets[:-1], len(code))
            high = np.minimum(np.maximum(offsets[1:] - 2, low), len(code))
            for k in range(len(self.languages)):
                sums = np.concatenate([[0.0], np.cumsum(self.logs[:, k][code], dtype=np.float64)])
                scores[first:end, k] = sums[high] - sums[low]
            filled = np.concatenate([[0], np.cumsum(code != 0)])
            counts[first:end] = filled[high] - filled[low]
        return scores, counts


def fit_triples(labelled: DataFrame, rows: int = TRAINING_ROWS) -> TripleModel:
    """Fit the triple model on at most ``rows`` rows of ``labelled`` (id, lang, text) that have a language."""
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL AND id IS NOT NULL")
    chosen = labelled.select("id").orderBy(F.xxhash64("id"), "id").limit(rows)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for first, end, data, offsets in text_slices(batch.column("text")):
                for i in range(first, end):
                    own = totals.setdefault(langs[i], np.zeros(_TRIPLES, np.int64))
                    own += np.bincount(_triples(data[offsets[i - first] : offsets[i - first + 1]]), minlength=_TRIPLES)
        for lang, n in totals.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(n[at])], names=["lang", "triple", "n"])

    sample = labelled.join(F.broadcast(chosen), "id", "left_semi").select("lang", "text")
    found = sample.mapInArrow(count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(set(found["lang"]))
    logs = np.zeros((_TRIPLES, len(languages) + 1), np.float32)
    logs[:, -1] = -np.log(_TRIPLES)
    for k, lang in enumerate(languages):
        own = found[found["lang"] == lang]
        n = np.full(_TRIPLES, 0.5)
        n[own["triple"]] += own["n"]
        n[0] = 0
        logs[:, k] = np.log(np.maximum(n, 0.5) / n.sum())
    logs[0] = 0
    return TripleModel(languages, logs)


def _softmax(scores: np.ndarray) -> np.ndarray:
    shares = np.exp(scores - scores.max(axis=1, keepdims=True))
    return shares / shares.sum(axis=1, keepdims=True)


def identify_languages(texts: DataFrame, model: TripleModel, smoothing: float = SMOOTHING, min_posterior: float = MIN_POSTERIOR) -> DataFrame:
    """Add the language of each row of ``texts``: text, declared, suffix, domain, host and any key columns.

    Returns the key columns with ``lang``, its ``posterior`` and ``accepted``.  Any column may be null: what is
    missing is no evidence.  A row is accepted if its text has letters and a known language has at least
    ``min_posterior``; a text without letters gets the language ``und``.
    """
    keys = [c for c in texts.columns if c not in ("text", "declared", "suffix", "domain", "host")]
    kept = [*keys, "declared", "suffix", "domain", "host"]
    shared = texts.sparkSession.sparkContext.broadcast(model)
    names, size = model.languages, len(model.languages)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, counts = shared.value.score(batch.column("text"))
            scores /= 3  # neighbouring triples share letters
            given = _softmax(scores)
            given[counts == 0] = 0
            columns = [batch.column(c) for c in kept] + [pa.array(counts)]
            columns += [pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), size).cast(pa.list_(pa.float64())) for x in (scores, given)]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "triples", "scores", "given"])

    fields = ", ".join(f"`{c}` {texts.schema[c].dataType.simpleString()}" for c in kept)
    scored = stored(texts.select(*kept, "text").mapInArrow(score, f"{fields}, triples long, scores array<double>, given array<double>"), "language")

    sums = F.array(*[F.coalesce(F.sum(F.get("given", F.lit(k))), F.lit(0.0)) for k in range(size)])

    def total(x: Column) -> Column:
        return F.aggregate(x, F.lit(0.0), lambda a, b: a + b)

    def smoothed(own: Column, above: Column) -> Column:
        return F.transform(F.zip_with(own, above, lambda n, p: n + smoothing * p), lambda n: n / (total(own) + smoothing))

    even = F.array(*[F.lit(1.0 / size)] * size)
    # each level's shares lean on those of the level above; one small row for everything starts it off
    overall = scored.agg(sums.alias("sums")).select(smoothed(F.col("sums"), even).alias("p")).first().p
    above = F.array(*[F.lit(float(x)) for x in overall])
    levels = scored.groupBy("suffix", "domain", "host").agg(sums.alias("by_host"))
    for level, by in (("by_suffix", ["suffix"]), ("by_domain", ["suffix", "domain"])):
        above_hosts = F.array(*[F.sum(F.get("by_host", F.lit(k))) for k in range(size)])
        own = levels.groupBy(*[F.col(c).alias(f"_{c}") for c in by]).agg(above_hosts.alias(level))
        levels = levels.join(own, reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by])).drop(*[f"_{c}" for c in by])
    for level, name in (("by_suffix", "suffix"), ("by_domain", "domain"), ("by_host", "host")):
        above = F.when(F.col(name).isNull(), above).otherwise(smoothed(F.col(level), above))
    priors = stored(levels.select(F.col("suffix").alias("_suffix"), F.col("domain").alias("_domain"), F.col("host").alias("_host"), above.alias("prior")), "priors")
    # of the texts in each language, the share that declares this one
    declared = scored.where("declared IS NOT NULL").groupBy("declared").agg(sums.alias("n"), F.count("*").alias("rows"))
    every = scored.where("declared IS NOT NULL").agg(sums.alias("n"), F.count("*").alias("rows")).first()
    all_n = F.array(*[F.lit(float(x or 0)) for x in (every.n or [0] * size)])
    reliable = F.zip_with("n", all_n, lambda n, t: (n + smoothing * F.col("rows") / max(every.rows, 1)) / (t + smoothing))
    declared = stored(declared.select(F.col("declared").alias("_declared"), reliable.alias("declares")), "declared")

    same = F.col("suffix").eqNullSafe(F.col("_suffix")) & F.col("domain").eqNullSafe(F.col("_domain")) & F.col("host").eqNullSafe(F.col("_host"))
    joined = scored.join(priors, same).join(declared, F.col("declared") == F.col("_declared"), "left")
    logs = F.zip_with("scores", "prior", lambda s, p: s + F.log(p))
    logs = F.zip_with(logs, F.coalesce("declares", F.array(*[F.lit(1.0)] * size)), lambda s, p: s + F.log(p))
    joined = joined.select(*keys, "triples", logs.alias("logs")).withColumn("best", F.array_max("logs"))
    posterior = 1 / total(F.transform("logs", lambda x: F.exp(x - F.col("best"))))
    lang = F.when(F.col("triples") == 0, NONE).otherwise(F.get(F.array(*map(F.lit, names)), F.array_position("logs", F.col("best")).cast("int") - 1))
    found = joined.select(*keys, "triples", lang.alias("lang"), posterior.alias("posterior"))
    return found.select(*keys, "lang", "posterior", ((F.col("lang") != NONE) & (F.col("posterior") >= min_posterior)).alias("accepted"))
