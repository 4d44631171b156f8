"""Find and remove passages of test items in training documents with a suffix automaton.

The words of all test items form one generalised suffix automaton: a graph with a state for every set of
places where the same run of words ends.  Fed with a document's words it always knows the longest run ending
at the current word that occurs in some item.  Where that run is at least a window long, the last
``window`` words are a copy of an item's words.

The automaton steps word by word in Python, so most words never reach it: a run of ``window`` item words
consists of neighbouring pairs that occur in an item, and numpy finds the stretches of such pairs first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.stored import shipped, stored
from gradeflow.llm.words import ALPHANUMERIC, LOWER, find_words, hash_words, text_slices

WINDOW = 13
#: A document is contaminated when at least this share of its words lies in copied windows.
COVERAGE = 0.05
#: Characters of item texts in one automaton.  More items take more passes over the documents.
BLOCK_CHARS = 8_000_000


def _words(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, end, data, offsets in text_slices(texts):
        data = LOWER[data]
        starts, ends, first_word = find_words(data, offsets, ALPHANUMERIC)
        yield first, end, hash_words(data, starts, ends), first_word


class ItemAutomaton:
    """Suffix automaton over the words of test items; reports copied windows and whose they are.

    An item with fewer than ``window`` words is one window of its own; an item without words has none.
    """

    def __init__(self, items: list[tuple[str | None, str | None]], window: int):
        self.window = window
        hashes, names = [], []
        for first, end, words, first_word in _words(pa.array([text for _, text in items], pa.string())):
            for i in range(first, end):
                own = words[first_word[i - first] : first_word[i - first + 1]]
                if len(own):
                    hashes.append(own)
                    names.append(items[i][0])
        self.vocabulary, ids = np.unique(np.concatenate(hashes) if hashes else np.zeros(0, np.uint64), return_inverse=True)
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: Per state the items whose window it spells; per state the items that end there whole, by length.
        self.windows: dict[int, set] = {}
        self.short: dict[int, dict[int, set]] = {}
        sequences = np.split(ids, np.cumsum([len(x) for x in hashes])[:-1]) if hashes else []
        self.shortest = min([window, *map(len, sequences)])
        pairs = [x[:-1].astype(np.int64) * len(self.vocabulary) + x[1:] for x in sequences]
        self.pairs = np.unique(np.concatenate(pairs)) if pairs else np.zeros(0, np.int64)
        for sequence in sequences:
            last = 0
            for word in sequence.tolist():
                last = self._extend(last, word)
        for name, sequence in zip(names, sequences, strict=True):
            words = sequence.tolist()
            for _, state, length in self.follow(words):
                if len(words) < window:
                    if length == len(words):
                        self.short.setdefault(state, {}).setdefault(length, set()).add(name)
                elif length >= window:
                    self.windows.setdefault(self._cut(state, window), set()).add(name)

    def _extend(self, last: int, word: int) -> int:
        """Add one word after state ``last``; return the state of the longer run."""
        known = self.next[last].get(word)
        if known is not None and self.length[known] == self.length[last] + 1:
            return known
        if known is not None:
            return self._split(last, word, known)
        new = self._state({}, self.length[last] + 1, 0)
        at = last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            target = self.next[at][word]
            self.link[new] = target if self.length[target] == self.length[at] + 1 else self._split(at, word, target)
        return new

    def _state(self, transitions: dict[int, int], length: int, link: int) -> int:
        self.next.append(transitions)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """Give the shorter runs of ``target`` a state of their own."""
        short = self._state(dict(self.next[target]), self.length[at] + 1, self.link[target])
        self.link[target] = short
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = short
            at = self.link[at]
        return short

    def _cut(self, state: int, length: int) -> int:
        """The state of the last ``length`` words of a run that ends in ``state``."""
        while self.length[self.link[state]] >= length:
            state = self.link[state]
        return state

    def follow(self, words: list[int]) -> Iterator[tuple[int, int, int]]:
        """Per word its place, the state, and the length of the longest run ending there that an item holds."""
        state = length = 0
        for place, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                length += 1
            yield place, state, length

    def search(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """The (start, end) of every copied window, and the items they belong to."""
        spans, names = [], set()
        for place, state, length in self.follow(words):
            if length >= self.window:
                spans.append((place + 1 - self.window, place + 1))
                names |= self.windows[self._cut(state, self.window)]
            while self.short and state > 0:
                for size, owners in self.short.get(state, {}).items():
                    if size <= length:
                        spans.append((place + 1 - size, place + 1))
                        names |= owners
                state = self.link[state]
        return spans, names

    def stretches(self, words: np.ndarray, first_word: np.ndarray) -> Iterator[tuple[int, int, list[int]]]:
        """(text, place of the first word in the slice, item words) of every stretch that can hold a window."""
        if not len(self.vocabulary) or not len(words):
            return
        found = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        known = self.vocabulary[found] == words
        if self.shortest > 1:
            joined = np.zeros(len(words), dtype=bool)  # with the word before it
            pair = found[:-1] * len(self.vocabulary) + found[1:]
            near = np.minimum(np.searchsorted(self.pairs, pair), max(len(self.pairs) - 1, 0))
            joined[1:] = known[:-1] & known[1:] & (self.pairs[near] == pair if len(self.pairs) else False)
        else:
            joined = known.copy()
        starts_text = np.zeros(len(words) + 1, dtype=bool)
        starts_text[first_word] = True
        joined &= ~starts_text[:-1]
        begins = np.flatnonzero(~joined)
        ends = np.append(begins[1:], len(words))
        keep = (ends - begins >= self.shortest) & (known[begins] | (ends - begins > 1))
        text = np.searchsorted(first_word, begins[keep], side="right") - 1
        for t, a, b in zip(text.tolist(), begins[keep].tolist(), ends[keep].tolist(), strict=True):
            yield t, a, [w if k else -1 for w, k in zip(found[a:b].tolist(), known[a:b].tolist(), strict=True)]


def _join(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1]:
            joined[-1] = (joined[-1][0], max(end, joined[-1][1]))
        else:
            joined.append((start, end))
    return joined


_FOUND = "n_words long, spans array<struct<start: long, end: long>>, items array<string>"


def copied_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Return (doc_id, text, n_words, spans, items) for every row of ``docs`` (doc_id, text).

    ``items`` has item_id and text.  Words are runs of lower-cased letters, digits and characters outside
    ASCII.  ``spans`` are the word ranges [start, end) covered by copied windows, in order and apart;
    ``items`` are the distinct ids of the items those windows occur in.  A null text has no words; an item
    without an id is found but not listed.  ``items`` is read in blocks of about ``block_chars`` characters,
    one automaton and one pass over the documents each, so no automaton outgrows a task's memory.
    """
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // block_chars))
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).selectExpr(
        "doc_id", "text", "0L AS n_words", "CAST(array() AS array<struct<start: long, end: long>>) AS spans", "CAST(array() AS array<string>) AS items"
    )
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string, {_FOUND}"
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        automaton = docs.sparkSession.sparkContext.broadcast(ItemAutomaton([(x.item_id, x.text) for x in own], window))
        found = found.mapInArrow(_scan(automaton), schema)
    return found


def _scan(automaton):
    def scan(batches):
        for batch in batches:
            counts = np.zeros(len(batch), np.int64)
            spans: dict[int, list[tuple[int, int]]] = {}
            names: dict[int, set] = {}
            for first, _end, words, first_word in _words(batch.column("text")):
                counts[first : first + len(first_word) - 1] = np.diff(first_word)
                for text, start, ids in automaton.value.stretches(words, first_word):
                    at = start - int(first_word[text])
                    new, owners = automaton.value.search(ids)
                    if new:
                        spans.setdefault(first + text, []).extend((a + at, b + at) for a, b in new)
                        names.setdefault(first + text, set()).update(x for x in owners if x is not None)
            old_spans, old_names = batch.column("spans"), batch.column("items")
            for row in spans:
                spans[row] = _join(spans[row] + [(x["start"], x["end"]) for x in old_spans[row].as_py()])
                names[row] = names[row] | set(old_names[row].as_py())
            if spans:
                rows = range(len(batch))
                old_spans = pa.array([[{"start": a, "end": b} for a, b in spans[i]] if i in spans else old_spans[i].as_py() for i in rows], old_spans.type)
                old_names = pa.array([sorted(names[i]) if i in names else old_names[i].as_py() for i in rows], old_names.type)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text"), pa.array(counts), old_spans, old_names], names=batch.schema.names)

    return scan


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """Return (doc_id, n_words, n_hit, items, contaminated) for every row of ``docs``.

    ``n_hit`` counts the words inside copied windows.  A document is contaminated when it has any and they
    make up at least ``coverage`` of its words.
    """
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    found = copied_spans(docs, items, window).select("doc_id", "n_words", hit.alias("n_hit"), "items")
    limit = round(1 / coverage)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (limit * F.col("n_hit") >= F.col("n_words")))


def contamination_report(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``contamination`` with the item list condensed to its length and a digest, which compare easily."""
    return contamination(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), "contaminated"
    )


def cut_copied_spans(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """Return (doc_id, text) of ``docs`` with the copied spans cut out of contaminated documents.

    A cut removes the words of a span and all that stands between them.  Other texts stay as they are.
    """

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, (text, n, spans) in enumerate(zip(texts, batch.column("n_words").to_pylist(), batch.column("spans").to_pylist(), strict=True)):
                if spans and sum(x["end"] - x["start"] for x in spans) >= coverage * n:
                    data = text.encode()
                    view = LOWER[np.frombuffer(data, np.uint8)]
                    starts, ends, _ = find_words(view, np.array([0, len(view)]), ALPHANUMERIC)
                    kept, at = [], 0
                    for x in spans:
                        kept.append(data[at : starts[x["start"]]])
                        at = ends[x["end"] - 1]
                    texts[i] = b"".join([*kept, data[at:]]).decode()
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return copied_spans(docs, items, window).mapInArrow(cut, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text string")


def without_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, coverage: float = COVERAGE) -> DataFrame:
    """Drop the contaminated rows of ``docs``; the rest keeps all its columns.  Rows without a doc_id stay."""
    found = contamination(docs, items, window, coverage).where("contaminated AND doc_id IS NOT NULL")
    bad = stored(found.select(F.col("doc_id").alias("_bad")).distinct(), "contaminated")
    return docs.join(shipped(bad), F.col("doc_id") == F.col("_bad"), "left_anti")
