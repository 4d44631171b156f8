"""Replace personal data and secrets in texts by keyed surrogates of the same type and form.

A surrogate is a keyed permutation of the entity itself, which settles what a table of replacements would have
to keep track of: the same entity gets the same surrogate in every document, different entities get different
ones, and nobody without the key can go back.  Digits turn into digits, letters into letters of the same
script, case and kind (vowel or consonant).  Every word of a name has its own surrogate, which later mentions
in the same text get too, with or without a title.  Names keep their last letters and their title, which carry
the gender; card numbers keep a valid check digit, addresses stay addresses.

A surrogate could by chance be another entity of the corpus, or the entity itself.  Such surrogates are found
over all documents first and drawn again with a numbered tweak, until none is an entity or anybody else's
surrogate.  Where an entity is so short that its form has hardly any values, later draws are longer.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradeflow.llm.stored import shipped, stored

_KEY_WORD = r"""(?=[pPtTsSaA])(?i:pass(?:word|wd|phrase|code)|pwd|token|secret(?:[_-]?key)?|api[ _-]?key|access[_-]?key)["']?\s{0,4}(?:=>|:=|[:=])\s{0,4}"""
#: Titles before any word, and titles that are also other words or parts of them, before a capital only.
_TITLE = r"\b(?:Mrs?|Herrn?|Frau|Madame|Monsieur|Señora?|Господин|Госпожа)(?:\. ?| )"
_TITLE_TOO = r"(?:Ms|Miss|Mx|Dra?|Prof|Professor|Mme|Mlle)(?:\. ?| )"
_PARTICLE_WORDS = "van|von|der|den|de|di|da|del|la|le|bin|al"
_PARTICLES = rf"(?:(?:{_PARTICLE_WORDS}) )*"
_WORD = r"[^\W\d_]+(?:['’-][^\W\d_]+)*"
_CAPITAL = "[A-ZÀ-ÝΑ-ΩА-Я]"
_NAME = rf"(?:[^\W\d_]\. ?(?={_CAPITAL}))*{_PARTICLES}{_WORD}(?: {_PARTICLES}{_CAPITAL}{_WORD})?"
#: What counts as an entity, tried in this order: its kind, what stands before it, and the entity.  After a key
#: word any value counts as a secret, because any word can be a password.
PATTERNS = [
    ("email", "", r"(?<![\w.+-])[\w.+-]++@[\w-]+(?:\.[\w-]+)+"),
    ("secret", "", r"\bAKIA[0-9A-Z]{16}\b"),
    ("secret", _KEY_WORD + '"', r'(?=[^\w"\n]*\w)[^"\n]++(?=")'),
    ("secret", _KEY_WORD + "'", r"(?=[^\w'\n]*\w)[^'\n]++(?=')"),
    ("secret", _KEY_WORD + "[\"']?", r"""(?![=:])(?=[^\w\s]*\w)[^\s"'`<>,;&()\[\]{}]*[\w/+=$#@%*^~-]"""),
    ("address", "", r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"),
    ("card", "", r"(?<![\w.+-])\d(?:[ -]?\d){12,18}(?![\w-])"),
    ("phone", "", r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)|(?<!\w)\(\d{3}\) ?\d{3}-\d{4}(?!\w)"),
    # without a country code: groups of 3, 3 and 4 digits, or nine digits and more after a zero that begin no date
    ("phone", "", r"(?<![\w.+-])(?:1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\w-]|\.\d)"),
    ("phone", "", r"(?<![\w.+-])(?=\(?0(?:[ ./()-]{0,3}\d){8})(?!\d\d?[./-]\d\d?[./-]\d{4}\b)(?:\(0\d{1,5}\) ?|0\d{1,5}(?: ?[/-] ?|[ .]))\d{2,8}(?:[ .-]\d{2,6}){0,4}(?![\w-]|\.\d)"),
    ("name", rf"{_TITLE}(?:{_TITLE_TOO})*", _NAME),
    ("name", rf"\b(?:{_TITLE_TOO})+(?={_PARTICLES}(?![a-zß-ÿα-ωа-я]))", _NAME),
]
_ENTITY = re.compile("|".join(f"{before}(?P<{kind}_{i}>{pattern})" for i, (kind, before, pattern) in enumerate(PATTERNS)))
_CAPITAL_WORD = re.compile(rf"(?<![^\W\d_])(?=[^\W\d_a-zß-ÿа-я]){_WORD}")
#: Every entity has a digit, an at sign, a title or a key word before it, so other texts need no closer look.
_HINT = re.compile(rf"\d|@|{_TITLE}|\b{_TITLE_TOO}|{_KEY_WORD}")
#: Letters that may take each other's place.
_KINDS = ["0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "àâáãåæèéêëìíîïòóôõöøœùúûüäÿ", "çñšžćč", "αεηιουω", "βγδζθκλμνξπρστφχψ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ"]
_KIND_OF = {letter: kind for kind in _KINDS for letter in kind}
#: Letters up to which a surrogate is a permutation; the values of longer ones are too many to collide.
_PERMUTED = 64
#: Draws of one length before the next are longer, and draws after which a form has no values left.
_SAME_LENGTH, _MOST_DRAWS = 3, 100


@lru_cache(1 << 16)
def _kind(letter: str) -> str:
    """The letters that may take the place of ``letter``; in other scripts, those of its sort in the same block."""
    letter = letter.lower()
    if letter in _KIND_OF or not letter.isalpha() or len(letter) > 1:
        return _KIND_OF.get(letter, "")
    start, sort = ord(letter) & ~127, unicodedata.category(letter)
    block = [c for c in map(chr, range(start, start + 128)) if unicodedata.category(c) == sort and c not in _KIND_OF]
    kind = "".join(c for c in block if len(c.upper()) == 1 and c.upper().lower() == c)
    return kind if letter in kind else ""


def _permute(number: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of the numbers below ``size``: a Feistel network, repeated until it lands below."""
    half = max(1, (size - 1).bit_length() + 1 >> 1)
    mask = (1 << half) - 1
    while True:
        left, right = number >> half, number & mask
        for step in range(6):
            digest = hashlib.blake2b(f"{step}:{tweak}:{right}".encode(), key=key, digest_size=min(64, half // 8 + 9)).digest()
            left, right = right, left ^ (int.from_bytes(digest) & mask)
        number = left << half | right
        if number < size:
            return number


def _permute_letters(text: str, fixed: int, key: bytes, tweak: str, one_kind: str = "") -> str:
    """Permute the letters and digits of ``text`` among their kinds, or within ``one_kind``; the last ``fixed`` letters stay.

    Every letter of a text beyond _PERMUTED letters is drawn from a keyed stream that depends on the whole text.
    """
    kinds = [one_kind or _kind(c) for c in text]
    places = [i for i, kind in enumerate(kinds) if kind]
    places = places[: len(places) - fixed] if fixed else places
    letters = list(text)
    if len(places) > _PERMUTED:
        seed = hashlib.blake2b(f"{tweak}:{text}".encode(), key=key).digest()
        stream = np.frombuffer(hashlib.shake_256(seed).digest(4 * len(places)), "<u4").tolist()
        drawn = [number % len(kinds[i]) for number, i in zip(stream, places, strict=True)]
    else:
        number, size = 0, 1
        for i in places:
            number, size = number + size * kinds[i].index(text[i].lower()), size * len(kinds[i])
        shape = "".join(kind[0] if kind else c for kind, c in zip(kinds, text, strict=True))
        number, drawn = _permute(number, size, key, f"{tweak}:{shape}"), []
        for i in places:
            number, at = divmod(number, len(kinds[i]))
            drawn.append(at)
    for i, at in zip(places, drawn, strict=True):
        letters[i] = kinds[i][at].upper() if text[i].isupper() else kinds[i][at]
    return "".join(letters)


def _check_digit_fits(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def canonical(kind: str, text: str) -> str:
    """The form in which two mentions of one entity are equal."""
    if kind in ("card", "phone"):
        return re.sub(r"\D", "", text)
    return text.lower() if kind in ("email", "name") else text


def _lengthened(kind: str, entity: str, times: int) -> str:
    """Repeat the first word; card numbers, addresses and access keys keep their length and have values enough."""
    if kind in ("card", "address") or entity.startswith("AKIA") or not times:
        return entity
    return entity + "0" * times if kind == "phone" else re.sub(r"\w+|.+", lambda m: m[0] * (1 + times), entity, count=1)


def surrogate(kind: str, entity: str, key: bytes, draw: int = 0) -> str:
    """The surrogate of a canonical entity, itself canonical; each ``draw`` is another permutation."""
    entity = _lengthened(kind, entity, draw // _SAME_LENGTH)
    tweak = f"{draw}.{kind}" if draw else kind
    if kind == "address":
        number = 0
        for part in entity.split("."):
            number = number << 8 | int(part)
        number = _permute(number, 1 << 32, key, tweak)
        return ".".join(str(number >> shift & 255) for shift in (24, 16, 8, 0))
    if kind == "card":
        found = _permute(int(entity), 10 ** len(entity), key, f"{tweak}{len(entity)}")
        while _check_digit_fits(f"{found:0{len(entity)}}") != _check_digit_fits(entity):
            found = _permute(found, 10 ** len(entity), key, f"{tweak}{len(entity)}")
        return f"{found:0{len(entity)}}"
    if kind == "email":
        name, _, ending = entity.rpartition(".")
        return f"{_permute_letters(name, 0, key, tweak + ending)}.{ending}"
    if kind == "secret" and re.fullmatch("[0-9a-f]+", entity):
        return _permute_letters(entity, 0, key, f"{tweak}{len(entity)}", "0123456789abcdef")
    if kind == "secret" and entity.startswith("AKIA"):
        return "AKIA" + _permute_letters(entity[4:], 0, key, tweak)
    return _permute_letters(entity, int(kind == "name" and entity[-1] in _KIND_OF), key, tweak)


def _write_like(text: str, found: str, kind: str) -> str:
    """Write a canonical surrogate in the form of the mention it replaces."""
    if kind in ("card", "phone"):
        digits = iter(found)
        return re.sub(r"\d", lambda _: next(digits), text) + "".join(digits)
    if kind in ("email", "name") and len(text) == len(found):
        return "".join(c.upper() if t.isupper() else c for t, c in zip(text, found, strict=True))
    if kind == "name" and text[0].isupper():
        return found.upper() if len(text) > 1 and text.isupper() else found.title()
    return found


def entities(text: str) -> Iterator[tuple[str, str, int, int]]:
    """Yield (kind, canonical form, start, end) of every entity in a text."""
    if _HINT.search(text):
        for match in _ENTITY.finditer(text):
            kind = match.lastgroup.split("_")[0]
            yield kind, canonical(kind, match[match.lastgroup]), *match.span(match.lastgroup)


def parts(kind: str, entity: str) -> list[str]:
    """The parts of an entity that have surrogates of their own: the words of a name, else the whole."""
    words = re.findall(_WORD, entity) if kind == "name" else [entity]
    return [w for w in words if w not in _PARTICLE_WORDS.split("|")] or words


def _digest(kind: str, entity: str) -> bytes:
    return hashlib.md5(f"{kind}:{entity}".encode(), usedforsecurity=False).digest()


def _replacer(key: bytes, redrawn: tuple[np.ndarray, np.ndarray]) -> Callable[[str], tuple[str, int]]:
    digests, draws = redrawn

    def draw_of(kind: str, entity: str) -> int:
        if not len(digests):
            return 0
        digest = np.bytes_(_digest(kind, entity))
        at = np.searchsorted(digests, digest)
        return int(draws[at]) if at < len(digests) and digests[at] == digest else 0

    def write(kind: str, entity: str, text: str) -> str:
        return _write_like(text, surrogate(kind, entity, key, draw_of(kind, entity)), kind)

    def replace(text: str) -> tuple[str, int]:
        found = list(entities(text))
        names = {part for kind, entity, _, _ in found if kind == "name" for part in parts(kind, entity)}
        mentions = 0

        def mention(match: re.Match) -> str:
            """Other words that are part of a name found in this text."""
            nonlocal mentions
            if match[0].lower() not in names:
                return match[0]
            mentions += 1
            return write("name", match[0].lower(), match[0])

        def between(part: str) -> str:
            return _CAPITAL_WORD.sub(mention, part) if names else part

        out, at = [], 0
        for kind, entity, start, end in found:
            out.append(between(text[at:start]))
            if kind == "name":
                own = set(parts(kind, entity))
                out.append(re.sub(_WORD, lambda m, own=own: write("name", m[0].lower(), m[0]) if m[0].lower() in own else m[0], text[start:end]))
            else:
                out.append(write(kind, entity, text[start:end]))
            at = end
        return ("".join([*out, between(text[at:])]), len(found) + mentions) if found else (text, 0)

    return replace


_FOUND = "kind string, entity string, surrogate string"


def _found(rows: list[tuple[str, str, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in range(3)], names=["kind", "entity", "surrogate"])


def _redraw(found: DataFrame, key: bytes) -> DataFrame | None:
    """Return (kind, entity, draw) for entities whose first surrogate clashes; None if there are none.

    ``found`` has every entity once with its first surrogate.  Of several entities with one surrogate, the
    first in order keeps it; the others, and all whose surrogate is an entity, draw again.
    """
    taken, pending, redrawn = found.select("kind", F.col("entity").alias("surrogate")), found, []
    for draw in range(1, _MOST_DRAWS):
        wanted = pending.select("kind", "surrogate")
        rivals = taken if draw == 1 else taken.join(shipped(wanted, "5"), ["kind", "surrogate"], "left_semi")
        claims = rivals.withColumns({"entity": F.lit(None).cast("string"), "taken": F.lit(True)}).unionByName(pending.withColumn("taken", F.lit(False)))
        claims = claims.groupBy("kind", "surrogate").agg(F.max("taken").alias("taken"), F.min("entity").alias("first"), F.count("entity").alias("n"))
        clashes = stored(claims.where("n > 1 OR taken AND n > 0").drop("n"), "clashes")
        again = pending.join(shipped(clashes, "5"), ["kind", "surrogate"]).where("taken OR entity != first").select("kind", "entity")

        def next_draw(batches: Iterator[pa.RecordBatch], draw: int = draw) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True)
                yield _found([(kind, entity, surrogate(kind, entity, key, draw)) for kind, entity in rows])

        taken = taken.unionByName(wanted)
        pending = stored(again.mapInArrow(next_draw, _FOUND), "redrawn")
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, redrawn).groupBy("kind", "entity").agg(F.max("draw").alias("draw")) if redrawn else None
        redrawn.append(pending.select("kind", "entity", F.lit(draw).alias("draw")))
    raise ValueError("too few values are left for surrogates of the same form")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Return (doc_id, text, n_replaced) for every row of ``docs`` (doc_id, text); a null text stays null.

    Every task gets the numbers of the draws that differ from the first, 17 bytes for each such entity.  There
    are about as many as entities times the share of all possible values that occur, a handful for most corpora.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {(kind, part) for text in batch.column(0).to_pylist() if text for kind, entity, _, _ in entities(text) for part in parts(kind, entity)}
            yield _found([(kind, entity, surrogate(kind, entity, key)) for kind, entity in sorted(found)])

    found = stored(docs.select(F.col("text").cast("string")).mapInArrow(find, _FOUND).distinct(), "entities")
    redrawn = _redraw(found, key)
    digests, draws = np.array([], "S16"), np.array([], "u1")
    if redrawn is not None:
        rows = redrawn.select(F.unhex(F.md5(F.concat_ws(":", "kind", "entity"))).alias("digest"), "draw").toArrow()
        digests, draws = np.array(rows["digest"].to_pylist(), "S16"), rows["draw"].to_numpy().astype("u1")
        order = np.argsort(digests)
        digests, draws = digests[order], draws[order]
    sent = docs.sparkSession.sparkContext.broadcast((digests, draws))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replace = _replacer(key, sent.value)
        for batch in batches:
            rows = [(None, 0) if text is None else replace(text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([t for t, _ in rows], pa.string()), pa.array([n for _, n in rows], pa.int32())], names=["doc_id", "text", "n_replaced"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(write, f"doc_id {doc_id}, text string, n_replaced int")
