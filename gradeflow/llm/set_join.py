"""Exact Jaccard self-join of documents on word shingles, answered as groups of linked documents.

Two documents are linked when their sets of five-word shingles have a Jaccard similarity of at least 0.75.
The join returns one row per document with the smallest document it reaches over such links.

1. Shingles are counted over all documents.  A shingle that no other document has cannot be part of an overlap,
   so a document of which less than three quarters are shared shingles has no link.  Of the others, a linked
   pair also shares one of the first few shared shingles (the prefix) in any global order; rare ones go first.
2. Every prefix shingle ties the documents that hold it to one of them, unless they share the shingle before it
   and so are tied already.  Ties are made within each slice of documents first, so that a shingle held by a
   third of all documents sends one entry per slice.  The connected groups of ties are *families*: linked
   documents are always in one family.
3. Within a family the sets are compared exactly.  Index lists are ordered by set size and the parts that
   cannot reach the similarity are skipped.  Once a set's overlaps are known, the answers of the sets most
   like it are derived from them: Jaccard distance is a metric, so a neighbour can only reach sets that lie
   near enough to the first one, and in most cases there is none left to look at.  Families larger than a
   block are compared block against block, each in a task of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.stored import components, partitions, shipped, stored
from gradeflow.llm.words import LOWER, NOT_SPACE, find_words, hash_runs, hash_words, mix, text_slices

SHINGLE_WORDS = 5
SIMILAR = 0.75
#: Bytes of text whose shingles are counted by one task, and sets compared with each other by one task.
TEXT_PER_BUCKET = 16_000_000
SETS_PER_BLOCK = 2048
_TOP = np.uint64(1 << 63)
#: Stands before the first token of a prefix; no token is as large.
_FIRST_TOKEN = np.uint64(2**64 - 1)


def _shingles(column: pa.Array, width: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Per slice of texts: first row, end row, the distinct shingle hashes of each text, offsets."""
    for first, end, data, offsets in text_slices(column):
        data = LOWER[data]
        starts, ends, first_word = find_words(data, offsets, NOT_SPACE)
        hashes, first_run = hash_runs(hash_words(data, starts, ends), first_word, width)
        text = np.repeat(np.arange(end - first, dtype=np.int32), np.diff(first_run))
        order = np.argsort(hashes)
        order = order[np.argsort(text[order], kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.ones(len(hashes), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        hashes, text = hashes[new], text[new]
        yield first, end, hashes, np.searchsorted(text, np.arange(end - first + 1))


def _star(tokens: np.ndarray, before: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tie the ids that share a token to the smallest of them; also return one entry per token for that one.

    ``before`` is the token that precedes this one in the same prefix.  Documents that share it as well are tied
    there already, so only one of them is tied here: copies with long common prefixes are not reported per token.
    """
    order = np.lexsort((ids, before, tokens))
    tokens, before, ids = tokens[order], before[order], ids[order]
    if not len(ids):
        return ids, ids, tokens, before, ids
    new = np.append(True, tokens[1:] != tokens[:-1])
    starts, token = np.flatnonzero(new), np.cumsum(new) - 1
    least = np.minimum.reduceat(ids, starts)
    tie = (new | np.append(True, before[1:] != before[:-1]) | (before == _FIRST_TOKEN)) & (ids != least[token])
    pairs = np.unique(np.stack([ids[tie], least[token[tie]]], axis=1), axis=0)
    own = np.flatnonzero(ids == least[token])
    own = own[np.unique(token[own], return_index=True)[1]]
    return pairs[:, 0], pairs[:, 1], tokens[own], before[own], ids[own]


_SPREAD = "bucket int, slice long, tokens binary, texts binary, counts binary"
_TIED = "doc_id long, n long, low long, high long, lead long, bucket int, tokens binary, before binary, ids binary"


def _rows(schema: str, length: int, **columns) -> pa.RecordBatch:
    """A batch of the given schema with nulls in the columns that are not given."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))]
    return pa.RecordBatch.from_arrays([pa.array(columns[n], k) if n in columns else pa.nulls(length, k) for n, k in fields], names=[n for n, _ in fields])


def _cut(values: list[np.ndarray], bucket: np.ndarray) -> Iterator[tuple[int, list[bytes]]]:
    """Per bucket that has entries, those of each array as bytes."""
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    values = [x[order] for x in values]
    for b, low, high in zip(found.tolist(), starts.tolist(), np.append(starts, len(bucket))[1:].tolist(), strict=True):
        yield b, [x[low:high].tobytes() for x in values]


def _spread(width: int, buckets: int):
    """Send 32 bits of every shingle's hash to a bucket; the rest of the hash picks the bucket.

    Two shingles that look the same there only make a document seem to share more than it does.  One more row
    per slice carries what is known of its documents.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, n_slices = TaskContext.get().partitionId(), 0
        for batch in batches:
            doc_ids = batch.column(0).to_numpy(zero_copy_only=False)
            for first, end, hashes, offsets in _shingles(batch.column(1), width):
                number, n_slices = part << 32 | n_slices, n_slices + 1
                sums = [np.concatenate([[0], np.cumsum(x)]).astype(np.uint64)[offsets] for x in (mix(hashes), mix(hashes ^ _TOP))]
                known = np.stack([doc_ids[first:end], np.diff(offsets), *(np.diff(x).view(np.int64) for x in sums)])
                yield _rows(_SPREAD, 1, bucket=[number % buckets], slice=[number], counts=[known.astype(np.int64).tobytes()])
                text = np.repeat(np.arange(end - first, dtype=np.uint16), np.diff(offsets))
                packed = list(_cut([hashes.astype(np.uint32), text], (hashes >> np.uint64(32)) % np.uint64(buckets)))
                yield _rows(_SPREAD, len(packed), bucket=[b for b, _ in packed], slice=[number] * len(packed), tokens=[x[0] for _, x in packed], texts=[x[1] for _, x in packed])

    return spread


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send the shingles of a bucket that several documents hold back to their slices, with their counts."""
    slices, tokens, texts = [], [], []
    for batch in batches:
        passed = batch.filter(batch.column("tokens").is_null())
        if len(passed):
            yield passed
        batch = batch.filter(batch.column("tokens").is_valid())
        bucket = batch.column("bucket")[0].as_py() if len(batch) else 0
        slices += batch.column("slice").to_pylist()
        tokens += [np.frombuffer(x, np.uint32) for x in batch.column("tokens").to_pylist()]
        texts += batch.column("texts").to_pylist()
    if not tokens:
        return
    every = np.sort(np.concatenate(tokens))
    starts = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    n = np.diff(np.append(starts, len(every)))
    shared, n = every[starts[n > 1]], np.minimum(n[n > 1], 65535).astype(np.uint16)
    if not len(shared):
        return
    for number, own, text in zip(slices, tokens, texts, strict=True):
        at = np.minimum(np.searchsorted(shared, own), len(shared) - 1)
        held = shared[at] == own
        if held.any():
            yield _rows(_SPREAD, 1, bucket=[bucket], slice=[number], tokens=[own[held].tobytes()], texts=[np.frombuffer(text, np.uint16)[held].tobytes()], counts=[n[at[held]].tobytes()])


def _prefixes(similar: float, buckets: int):
    """Per document its set's size and digest, ties within the slice, and packed prefix entries."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, tokens, texts, counts = None, [np.zeros(0, np.uint64)], [np.zeros(0, np.uint16)], [np.zeros(0, np.uint16)]
        for batch in batches:
            for row in batch.to_pylist():
                if row["tokens"] is None:
                    known = np.frombuffer(row["counts"], np.int64).reshape(4, -1)
                else:
                    tokens.append(np.frombuffer(row["tokens"], np.uint32).astype(np.uint64) | np.uint64(row["bucket"] << 32))
                    texts.append(np.frombuffer(row["texts"], np.uint16))
                    counts.append(np.frombuffer(row["counts"], np.uint16))
        ids, n, low, high = known
        yield _rows(_TIED, len(ids), doc_id=ids, n=n, low=low, high=high)
        tokens, texts, counts = np.concatenate(tokens), np.concatenate(texts), np.concatenate(counts)
        shared = np.bincount(texts, minlength=len(ids))
        prefix = shared - np.ceil(similar * n - 1e-9).astype(np.int64) + 1
        kept = prefix[texts] > 0
        tokens, texts, counts = tokens[kept], texts[kept], counts[kept]
        order = np.lexsort((mix(tokens), counts, texts))
        first = np.searchsorted(texts[order], np.arange(len(ids)))
        order = order[np.arange(len(order)) - first[texts[order]] < prefix[texts[order]]]
        tokens, texts = tokens[order], texts[order]
        before = np.full(len(tokens), _FIRST_TOKEN)
        before[1:] = np.where(texts[1:] == texts[:-1], tokens[:-1], _FIRST_TOKEN)
        source, lead, tokens, before, holders = _star(tokens, before, ids[texts])
        yield _rows(_TIED, len(source), doc_id=source, lead=lead)
        packed = list(_cut([tokens, before, holders], mix(tokens) % np.uint64(buckets)))
        yield _rows(_TIED, len(packed), bucket=[b for b, _ in packed], **{name: [x[i] for _, x in packed] for i, name in enumerate(("tokens", "before", "ids"))})

    return prefixes


def _ties(docs: DataFrame, width: int, similar: float) -> DataFrame:
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, -(-size // TEXT_PER_BUCKET))
    spread = docs.select("doc_id", "text").mapInArrow(_spread(width, buckets), _SPREAD)
    prefixes = _prefixes(similar, buckets)
    return spread.groupBy("bucket").applyInArrow(_count, _SPREAD).groupBy("slice").applyInArrow(prefixes, _TIED)


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tie documents of different slices that hold the same prefix shingle."""
    kinds = {"tokens": np.uint64, "before": np.uint64, "ids": np.int64}
    entries = {name: [] for name in kinds}
    for batch in batches:
        for name, kind in kinds.items():
            entries[name] += [np.frombuffer(x, kind) for x in batch.column(name).to_pylist()]
    source, lead, *_ = _star(*map(np.concatenate, entries.values()))
    yield pa.RecordBatch.from_arrays([pa.array(source), pa.array(lead)], names=["src", "dst"])


def link_sets(tokens: np.ndarray, offsets: np.ndarray, similar: float) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the similarity graph of some sets, as two arrays of set numbers.

    Set i holds the distinct ``tokens[offsets[i]:offsets[i + 1]]``.
    """
    sizes = np.diff(offsets)
    by_size = np.argsort(sizes, kind="stable")
    place = np.empty(len(sizes), np.int64)
    place[by_size] = np.arange(len(sizes))
    ordered_sizes = sizes[by_size]
    _, token = np.unique(tokens, return_inverse=True)
    # index lists, each in order of set size: key = token, place
    index = np.sort(token * len(sizes) + np.repeat(place, sizes))
    holders = index % max(len(sizes), 1)
    open_ = np.ones(len(sizes), dtype=bool)  # by place
    from_, to = [], []
    percent = round(similar * 100)

    def look(p: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Open sets that overlap with set p: their places, intersections and unions."""
        i = by_size[p]
        own = token[offsets[i] : offsets[i + 1]] * len(sizes)
        low = np.searchsorted(ordered_sizes, np.floor(sizes[i] * reach - 1e-9), side="left")
        high = np.searchsorted(ordered_sizes, np.ceil(sizes[i] / reach + 1e-9), side="right")
        a, b = np.searchsorted(index, own + low), np.searchsorted(index, own + high)  # skips what is too small or too large
        lengths = b - a
        at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths) + np.repeat(a, lengths)
        both = np.bincount(holders[at], minlength=0)
        other = np.flatnonzero(both)
        other = other[open_[other]]
        return other, both[other], sizes[i] + ordered_sizes[other] - both[other]

    # a set at distance 1 - similar from the first can reach sets at twice that distance from it
    reach = max(0.01, 1 - 2 * (1 - similar))
    for start in range(len(sizes)):
        if not open_[start]:
            continue
        open_[start] = False
        waiting = [start]
        while waiting:
            p = waiting.pop()
            other, both, union = look(p)
            linked = 100 * both >= percent * union
            near = other[linked]
            open_[near] = False
            from_ += [by_size[near]]
            to += [np.full(len(near), by_size[p])]
            far = 1 - both / union
            rest = far[~linked]
            if len(near) and len(rest):
                # by the triangle inequality a neighbour has answers left only if it is far enough out
                waiting += near[far[linked] + (1 - similar) >= rest.min() - 1e-9].tolist()
    return (np.concatenate(from_), np.concatenate(to)) if from_ else (np.zeros(0, np.int64),) * 2


def _compare(width: int, similar: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, tokens, sizes = [], [], []
        for batch in batches:
            doc_ids = batch.column("doc_id").to_numpy()
            for first, end, hashes, offsets in _shingles(batch.column("text"), width):
                ids.append(doc_ids[first:end])
                tokens.append(hashes)
                sizes.append(np.diff(offsets))
        ids = np.concatenate(ids)
        source, other = link_sets(np.concatenate(tokens), np.concatenate([[0], np.cumsum(np.concatenate(sizes))]), similar)
        yield pa.RecordBatch.from_arrays([pa.array(ids[source]), pa.array(ids[other])], names=["src", "dst"])

    return compare


def jaccard_groups(docs: DataFrame, width: int = SHINGLE_WORDS, similar: float = SIMILAR) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id long, text string).

    Words are runs of bytes other than white space, A-Z lower-cased.  A text of fewer than ``width`` words
    is one shingle; a null, empty or blank text has none and is linked with nothing.  ``component_id`` is the
    smallest doc_id reachable over links, the document's own included.  Rows that repeat a doc_id count as one
    document holding the links of each; rows without a doc_id are returned as groups of their own with a
    null id.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = stored(_ties(docs.where("doc_id is not null"), width, similar), "ties")
    sets = found.where("n is not null").select("doc_id", "n", "low", "high")
    # equal sets: the smallest document stands for all
    firsts = sets.where("n > 0").groupBy("n", "low", "high").agg(F.min("doc_id").alias("dst"))
    copies = stored(sets.where("n > 0").join(firsts, ["n", "low", "high"]).select(F.col("doc_id").alias("src"), "dst"), "copies")
    ties = found.where("lead is not null").select(F.col("doc_id").alias("src"), F.col("lead").alias("dst"))
    met = found.where("bucket is not null").select("bucket", "tokens", "before", "ids").groupBy("bucket").applyInArrow(_meet, "src long, dst long")
    families = components(ties.unionByName(met))
    families = stored(families.join(copies.where("src = dst").select(F.col("src").alias("node")), "node", "left_semi"), "families")
    # small families share tasks; a larger one is cut into blocks, and every two blocks meet in one task
    sizes = families.groupBy("component").agg(F.count("*").alias("size")).where("size > 1").withColumn("blocks", F.ceil(F.col("size") / SETS_PER_BLOCK))
    packs = max(partitions(docs.sparkSession), -(-families.count() // SETS_PER_BLOCK))
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    groups = (
        families.join(sizes, "component")
        .select("component", "node", "blocks", block.alias("own"), other.alias("other"))
        .select(
            F.col("node").alias("doc_id"),
            F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.col("component")).alias("family"),
            F.when(F.col("blocks") == 1, -1).otherwise(F.least("own", "other")).alias("low"),
            F.when(F.col("blocks") == 1, -1).otherwise(F.greatest("own", "other")).alias("high"),
        )
    )
    links = docs.join(shipped(stored(groups, "groups"), "4"), "doc_id").groupBy("family", "low", "high").applyInArrow(_compare(width, similar), "src long, dst long")
    reached = components(links.unionByName(copies))
    result = sets.select("doc_id", F.col("n").alias("n_shingles")).join(reached.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    lost = docs.where("doc_id is null").select("doc_id", F.lit(None).cast("long").alias("n_shingles"), F.lit(None).cast("long").alias("component_id"))
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")).unionByName(lost)


def one_of_each_group(docs: DataFrame, width: int = SHINGLE_WORDS, similar: float = SIMILAR) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of linked documents, with all its columns.

    Rows that repeat a kept doc_id all stay, as do rows without one.
    """
    later = stored(jaccard_groups(docs, width, similar).where("doc_id > component_id").select(F.col("doc_id").alias("_later")).distinct(), "later")
    return docs.join(shipped(later), F.col("doc_id") == F.col("_later"), "left_anti")
