"""Spelling variants, conversation repair and token files against brute force and exact round trips."""

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from gradeflow.llm import conversation_repair, queries, spelling, token_files


def near(a, b):
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_match_brute_force(spark):
    draw = random.Random(4)
    words = {"".join(draw.choices("abé", k=draw.randint(1, 6))): 5 ** draw.randint(0, 5) + draw.randint(0, 1) for _ in range(300)}
    words |= {"zz": 1, "": 7}
    expected = set()
    forms = {}
    for word, n in words.items():
        others = sorted((-words[x], x) for x in words if near(word, x))
        forms[word] = (others[0][1], -others[0][0]) if others and -others[0][0] >= 5 * n else (None, None)
        expected.add((word, forms[word][0], n, len(others), forms[word][1]))
    found = spelling.group_spelling_variants(spark.createDataFrame([*((w, n, 0, "x") for w, n in words.items()), (None, 3, 0, "x")], "word string, n int, near int, root string")).collect()
    assert {(x.word, x.form, x.n, x.n_near, x.form_n) for x in found} == expected and len(found) == len(words)
    for x in found:
        root = x.word
        while forms[root][0]:
            root = forms[root][0]
        assert x.root == root


def test_words_and_their_counts(spark):
    texts = ["Straße straße ÉTÉ été-Ware 3wares, Wares", None, "", "a×b " * 30_000, "wares"]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    expected = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert {tuple(x) for x in spelling.count_words(spelling.words_of(docs), 1, 1).collect()} == set(expected.items())
    assert {tuple(x) for x in spelling.count_words(spelling.words_of(docs), 5, 2).collect()} == {("wares", 3), ("straße", 2)}
    assert spelling.group_spelling_variants(spelling.count_words(spelling.words_of(docs.limit(0)))).count() == 0


def every_repair(turns, inserts):
    """All edits with up to so many insertions that give a sound conversation, with their costs."""
    for n in range(inserts + 1):
        for places in itertools.combinations_with_replacement(range(len(turns) + 1), n):
            for edits in itertools.product("KRD", repeat=len(turns)):
                audit = "".join("I" * places.count(i) + (edits[i] if i < len(turns) else "") for i in range(len(turns) + 1))
                cost, roles, i = 0, "", 0
                for edit in audit:
                    free = "a" if roles.endswith("u") else "u"
                    if edit == "I":
                        cost, roles = cost + 3, roles + free
                        continue
                    turn, i = turns[i], i + 1
                    if edit == "D":
                        cost += 4
                        continue
                    roles += "?" if turn == "-" else turn.lower() if edit == "K" else free
                    cost += 3 * turn.isupper() + 3 * (edit == "R")
                if re.fullmatch("(s?(ua)+)?", roles):
                    yield cost, audit


@pytest.mark.parametrize("length", range(5))
def test_cheapest_edits_match_brute_force(length):
    draw = random.Random(length)
    for _ in range(60 if length else 1):
        turns = "".join(draw.choices("suaxSUA-", k=length))
        assert conversation_repair.cheapest_edits(turns) == min(every_repair(turns, 2)), turns


def test_equal_hashes_are_confirmed(monkeypatch):
    usual = [conversation_repair.cheapest_edits.__wrapped__(t) for t in ("uuaasx", "aUUs-a", "su" * 40 + "uu")]
    monkeypatch.setattr(conversation_repair, "_PRIME", 1)
    assert [conversation_repair.cheapest_edits.__wrapped__(t) for t in ("uuaasx", "aUUs-a", "su" * 40 + "uu")] == usual


def test_conversations_are_repaired(spark):
    # made-up chats with deliberate faults
    turns = [
        (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"), (1, 5, "user", " \n"), (1, 6, "user", "Why"),
        (2, None, "user", "One."), (2, 1, None, "Two."), (2, 3, "tool", None),
        (None, 1, "assistant", "Alone."), (3, 1, "user", None),
    ]
    turns += [(4, i, "user" if i % 2 else "assistant", f"{i}. " + "long " * 50 + ".") for i in range(1, 3001)]
    table = spark.createDataFrame([(*x, "x") for x in turns], "conv_id long, turn long, role string, text string, at string")
    report, repaired = conversation_repair.repair_conversations(table)
    found = {x.conv_id: tuple(x)[1:] for x in report.collect()}
    assert found == {
        1: (2, 1, 1, 1, 2, 12, "KKDDD"),
        2: (1, 1, 0, 0, 2, 7, "KRD"),
        3: (0, 1, 0, 0, 0, 4, "D"),
        4: (0, 0, 0, 0, 0, 0, "K" * 3000),
        None: (0, 0, 0, 0, 0, 3, "IK"),
    }
    texts = {}
    for x in sorted(repaired.collect(), key=lambda x: x.position):
        texts.setdefault(x.conv_id, []).append(f"{x.role}:{x.text}")
    assert texts[1] == ["user:Hi.", "assistant:Hello!"] and texts[None] == ["user:", "assistant:Alone."] and len(texts[4]) == 3000
    assert texts[2] == ["user:One.", "assistant:Two."] and 3 not in texts
    digests = {x.conv_id: x.sha256 for x in conversation_repair.transcript_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(t).encode()).hexdigest() for i, t in texts.items()}
    empty_report, nothing = conversation_repair.repair_conversations(table.limit(0))
    assert empty_report.count() == nothing.count() == conversation_repair.transcript_digests(nothing).count() == 0


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_token_files_are_an_exact_round_trip(spark, tmp_path, end_id):
    import zstandard
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    texts = [(i, f"Text {i} " + "of words " * (i % 9)) for i in range(300, 0, -1)] + [(7, None), (None, "none"), (0, ""), (9, "same"), (9, "same"), (500, "long " * 70_000)]
    docs = spark.createDataFrame([(*x, "x") for x in texts], "doc_id long, text string, ids string")
    folder = str(tmp_path / "files")
    token_files.write_token_files(docs, folder, queries.tokenizer_file(), end_id, text_per_file=9_000)
    rows = sorted(token_files.read_token_files(spark, folder).collect(), key=lambda x: x.start)
    ids = [np.frombuffer(x["ids"], "<u4").tolist() for x in rows]
    expected = Counter((i, *tokenizer.encode(t or "", add_special_tokens=False).ids, end_id) for i, t in texts)
    assert Counter((x.doc_id, *i) for x, i in zip(rows, ids, strict=True)) == expected
    assert [x.doc_id or -1 for x in rows] == sorted(x.doc_id or -1 for x in rows)
    assert [x.start for x in rows] == [0, *np.cumsum([x.n_tokens for x in rows])[:-1].tolist()]
    # any zstandard reader gets the plain ids
    files = sorted((tmp_path / "files").glob("*.zst"))
    plain = b"".join(zstandard.ZstdDecompressor().stream_reader(f.open("rb"), read_across_frames=True).read() for f in files)
    assert len(files) > 1 and np.frombuffer(plain, "<u2" if end_id == 2 else "<u4").tolist() == [x for i in ids for x in i]
    some = token_files.read_token_files(spark, folder, [9, 300, 12345]).collect()
    assert sorted(some) == sorted(x for x in rows if x.doc_id in (9, 300))
    assert token_files.read_token_files(spark, folder, []).count() == 0


def test_damaged_token_files_are_reported(spark, tmp_path):
    folder = str(tmp_path / "files")
    docs = spark.createDataFrame([(1, "one two"), (2, "three four")], "doc_id long, text string")
    token_files.write_token_files(docs, folder, queries.tokenizer_file(), 2)
    (path,) = (tmp_path / "files").glob("*.zst")
    (tmp_path / "files" / f".{path.name}.crc").unlink(missing_ok=True)
    data = bytearray(path.read_bytes())
    data[-9 - 12 * 3 + 8] ^= 1  # the first checksum of the seek table
    path.write_bytes(data)
    assert token_files.read_token_files(spark, folder, [2]).count() == 1
    with pytest.raises(Exception, match="frame 0 of .* is damaged"):
        token_files.read_token_files(spark, folder).collect()


def test_no_documents_give_no_token_files(spark, tmp_path):
    folder = str(tmp_path / "files")
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), folder, queries.tokenizer_file(), 2)
    assert token_files.read_token_files(spark, folder).count() == 0
