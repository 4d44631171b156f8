"""The corpus operators against brute force, exact round trips and held-out accuracy, on small made-up rows."""

import html
import json
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gradeflow.llm import decontaminate, html_text, language, line_dedup, packing, queries, set_join, surrogates, tool_calls, url_filter, vector_search

DOCS = "doc_id long, text string, items string, extra int"  # columns that clash with names used inside


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in texts], DOCS)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts: nulls, blanks, copies, near copies, one very long text, repeated lines."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(400)] + ["É", "中文", "a,b"]
    texts = [" ".join(draw.choices(words, k=draw.choice([1, 3, 5, 12, 40, 80]))) for _ in range(60)]
    near = []
    for text in texts[:40]:
        parts = text.split()
        parts[draw.randrange(len(parts))] = "changed"
        near.append("\n".join([" ".join(parts), "tail"]))
    return list(enumerate([None, "", " \t\n", "One", "one", *texts, *near, *texts[:9], " ".join(draw.choices(words, k=60_000))]))


def test_similar_groups_match_brute_force(spark, odd_texts):
    sets = {}
    for i, text in odd_texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = {k: new if g == old else g for k, g in group.items()}
    found = set_join.jaccard_groups(documents(spark, odd_texts)).collect()
    assert {tuple(x) for x in found} == {(i, len(sets[i]), group[i]) for i in sets}
    kept = set_join.one_of_each_group(documents(spark, [*odd_texts, (None, "One")]))
    assert kept.columns == ["doc_id", "text", "items", "extra"]
    assert {x.doc_id for x in kept.collect()} == set(group.values()) | {None}


def test_large_families_are_compared_in_blocks(spark, odd_texts, monkeypatch):
    whole = {tuple(x) for x in set_join.jaccard_groups(documents(spark, odd_texts)).collect()}
    monkeypatch.setattr(set_join, "SETS_PER_BLOCK", 1)
    assert {tuple(x) for x in set_join.jaccard_groups(documents(spark, odd_texts)).collect()} == whole


def test_contamination_matches_brute_force(spark, odd_texts):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [("a", odd_texts[12][1]), ("b", " ".join(odd_texts[-1][1].split()[100:130])), ("c", "One"), ("d", None), ("e", ""), ("b", "w1 w2 w3"), (None, "w5 w6")]
    table = spark.createDataFrame(items, "item_id string, text string")
    windows = {}
    for name, text in items:
        w = re.findall(pattern, lower(text))
        for k in range(max(1, len(w) - 12)) if w else ():
            windows.setdefault(tuple(w[k : k + 13]), set()).add(name)
    expected = {}
    for i, text in odd_texts:
        w, hit, names = re.findall(pattern, lower(text)), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    names |= windows[tuple(w[k : k + size])] - {None}
        expected[i] = (len(w), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(w))
    found = decontaminate.contamination(documents(spark, odd_texts), table).collect()
    assert {x.doc_id: (x.n_words, x.n_hit, x["items"], x.contaminated) for x in found} == expected
    blocks = decontaminate.copied_spans(documents(spark, odd_texts), table, block_chars=50).collect()
    assert {x.doc_id: (sum(s.end - s.start for s in x.spans), sorted(x["items"])) for x in blocks} == {i: e[1:3] for i, e in expected.items()}
    text = "left, w1 w2 w3 (right)"
    cut = decontaminate.cut_copied_spans(documents(spark, [(1, text)]), table.where("item_id = 'b'")).first().text
    assert cut == "left,  (right)"


@pytest.mark.parametrize("seed, min_words", [(0, 5), (1, 7), (2, 4)])
def test_repeated_runs_match_brute_force(spark, seed, min_words):
    draw = random.Random(seed)
    texts = [(i, "\n".join(draw.choices(["a b", "c", "d e f", "", "g h i j", "k l"], k=draw.randint(1, 9)))) for i in range(25)]
    first, gone = {}, {i: set() for i, _ in texts}
    for i, text in texts:
        lines = text.split("\n")
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if sum(len(x.split()) for x in run) >= min_words:
                    doc, start = first.setdefault(run, (i, a))
                    if (doc, start) != (i, a):
                        gone[i] |= set(range(max(a, start + b - a) if doc == i else a, b))
    expected = {i: "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in texts}
    found = line_dedup.delete_repeated_lines(documents(spark, [*texts, (None, "a b"), (99, None)]), min_words).collect()
    assert {x.doc_id: x.text for x in found} == expected | {None: "a b", 99: None}


def test_packing_is_an_exact_round_trip(spark, odd_texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    texts = [*odd_texts, (500, "it's <|endoftext|> 12\u00a03 e\u0301")]
    rows = packing.pack_documents(documents(spark, texts), queries.tokenizer_file(), capacity=64).collect()
    lengths = Counter()
    for x in rows:
        assert x.start == 64 * x.piece
        lengths[x.doc_id] += x.length
    assert lengths == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) + 1 for i, t in texts}
    sequences = {}
    for x in sorted(rows, key=lambda x: x.offset):
        assert x.offset == sequences.get(x.sequence_id, 0)
        sequences[x.sequence_id] = x.offset + x.length
    assert max(sequences.values()) <= 64 and len(sequences) <= 1.02 * sum(lengths.values()) / 64 + 1


def test_languages_on_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(2)) == 0
    model = language.fit_triples(docs.where(~held_out).select(F.col("doc_id").alias("id"), "lang", "text"))
    rows = queries.document_evidence(docs.where(held_out)).withColumn("truth", F.col("declared")).withColumn("declared", F.lit(None).cast("string"))
    found = language.identify_languages(rows, model).collect()
    assert sum(x.lang == x.truth for x in found) >= 0.98 * len(found)
    nothing = language.identify_languages(rows.limit(2).withColumn("text", F.lit(None).cast("string")), model).collect()
    assert [(x.lang, x.accepted) for x in nothing] == [("und", False)] * 2
    assert language.identify_languages(rows.limit(0), model).count() == 0


def test_vector_search_matches_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = {i: [float(x) for x in draw.integers(-9, 9, 6)] for i in range(500)} | {i: [3.0] * 6 for i in range(500, 700)}
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, []), (904, [1.0]), (None, [1.0] * 6)]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<double>")
    expected = set()
    for q in (i for i in vectors if i % 50 == 0):
        best = sorted((-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q)[:5]
        expected |= {(q, n + 1, i, int(-score)) for n, (score, i) in enumerate(best)}
    assert {tuple(x) for x in vector_search.most_similar(table, table.where("vec_id % 50 = 0"), 5).collect()} == expected


def test_url_rules_and_reputation(spark):
    urls = ["https://WWW.Example.org/es/1", "http://example.org/en/12?q", "http://a.org/x", "http://b.com/fr/1", "http://b.com/de/#a", "x", None, "a://notorg/"]
    pages = [(i, u, None) for i, u in enumerate(urls)] + [(100 + i, "http://bad.net/", 1) for i in range(40)] + [(200 + i, f"http://h{i}.net/", 0) for i in range(40)]
    found = {x.page_id: x for x in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, bad long")).collect()}
    assert [found[i].rule for i in range(8)] == ["example.org/es/", "example.org/en/1", "org/", "com/fr/", "com/de/", None, None, None]
    assert [found[i].verdict for i in range(5)] == ["block", "block", "allow", "allow", "block"]
    assert (found[0].host, found[1].path, found[5].host, found[6].path) == ("www.example.org", "/en/12", "", "")
    assert (found[100].verdict, found[200].verdict) == ("block", "allow")


def plain_reputation(outcomes):
    """The shares of bad pages and their lower bounds, host by host in plain Python, for hosts like a.b.net."""

    def level(members, parent):
        groups = {}
        for name, (n, k) in members.items():
            groups.setdefault(parent(name), []).append((n, k))
        sums = {g: (sum(n for n, _ in m), sum(k for _, k in m)) for g, m in groups.items()}
        spread = least = most = 0
        for g, m in groups.items():
            (n, k), m = sums[g], [x for x in m if x[0]]
            if n:
                chance = k / n * (1 - k / n)
                spread += sum(a * (b / a - k / n) ** 2 for a, b in m)
                least += chance * (len(m) - 1)
                most += chance * (n - sum(a * a for a, _ in m) / n)
        return sums, min(1000, max(2, (most - spread) / max(spread - least, 1e-9))) if most else 2

    hosts = {}
    for host, bad in outcomes:
        n, k = hosts.get(host, (0, 0))
        hosts[host] = (n + (bad is not None), k + (bad or 0))
    domains, host_strength = level(hosts, lambda h: ".".join(h.split(".")[-2:]))
    suffixes, domain_strength = level(domains, lambda d: d.split(".")[-1])
    total, suffix_strength = level(suffixes, lambda s: "")
    n, k = total[""]
    shrink = lambda nk, mean, strength: (nk[1] + strength * mean) / (nk[0] + strength)
    means = {s: shrink(nk, (k + 1) / (n + 2), suffix_strength) for s, nk in suffixes.items()}
    means = {d: shrink(nk, means[d.split(".")[-1]], domain_strength) for d, nk in domains.items()}
    found = {}
    for h, nk in hosts.items():
        share = shrink(nk, means[".".join(h.split(".")[-2:])], host_strength)
        found[h] = (share, max(0, share - 1.645 * (share * (1 - share) / (nk[0] + host_strength + 1)) ** 0.5))
    return found


def test_reputation_matches_plain_python(spark):
    draw = random.Random(5)
    outcomes = [(f"h{draw.randint(0, 3)}.d{d}.{'net' if d % 2 else 'com'}", int(draw.random() < draw.choice([0.1, 0.9]))) for d in range(12) for _ in range(draw.randint(1, 30))]
    outcomes += [("only.bad.net", 1)] * 3 + [(f"u{i}.quiet.net", None) for i in range(500)]
    found = url_filter.host_reputation(spark.createDataFrame(outcomes, "host string, bad long")).collect()
    assert {x.host: (pytest.approx(x.bad_share), pytest.approx(x.bad_share_low)) for x in found} == plain_reputation(outcomes)
    # hosts without labels change nothing for the others
    labelled = [x for x in outcomes if x[1] is not None]
    fewer = url_filter.host_reputation(spark.createDataFrame(labelled, "host string, bad long")).collect()
    assert {x.host: pytest.approx(x.bad_share) for x in fewer} == {x.host: x.bad_share for x in found if not x.host.startswith("u")}
    assert url_filter.judge_urls(spark.createDataFrame([], "page_id long, url string, bad long")).count() == 0


def test_main_text():
    page = """<html><head><title>t</title><script>"<p>"</script></head><body><nav>menu</nav><div class="cookie notice">ok?</div>
    <article><header>by</header><h1>A &amp; B</h1><p>one <b>two</b>\n three<br>four<p title=">">five<aside>no</aside>
    <form>no</form><div class="comments">no</div></article><footer>end</footer>"""
    assert html_text.main_text(page, set()) == "A & B\n\none two three four\n\nfive"
    assert html_text.main_text("", set()) == "" and html_text.main_text("a < b &lt;", set()) == "a < b <"


@pytest.mark.parametrize(
    "page",
    [
        '<body class="single no-sidebar"><article>text</article></body>',
        '<body class="sidebar"><main id="header"><p>text</main></body>',
        '<article class="post has-comments comments">text<div class="comments">no</div></article>',
        '<div class="no-sidebar"><p>text</div><div class="wide sidebar">no</div>',
        "<html><head><title>no</title><body><p>text</p></body></html>",
        "<html><head><title>no</title><p>text</p></html>",
    ],
)
def test_labels_and_open_heads_do_not_hide_the_text(page):
    assert html_text.main_text(page, set()) == "text"


@pytest.mark.parametrize("name", ["comments-section", "user-comments", "reader-comments wide", "post_comments_2"])
def test_comments_under_any_name_go(name):
    assert html_text.main_text(f'<article><p>text</p><div class="{name}"><p>no</p></div></article>', set()) == "text"
    assert html_text.main_text(f'<article><div class="has-{name.split()[0]}"><p>text</p></div></article>', set()) == "text"


def test_pages_with_unfinished_markup():
    start = time.time()
    assert html_text.main_text("<p>text</p>" + "<a " * 100_000, set()).startswith("text\n\n<a <a")
    assert time.time() - start < 5
    assert html_text.main_text("<p>text<script>if (a > b) no", set()) == "text"
    assert html_text.main_text("<p>text<!-- no <b>no", set()) == html_text.main_text("<p>text<!-- no", set()) == "text"
    assert html_text.main_text("<p>text<!-- no --> and more", set()) == "text and more"


def test_articles_keep_headings_that_repeat(spark):
    pages = [f"<body><article><h2>Ingredients</h2><p>text {i}</p><p>Buy our book</p></article></body>" for i in range(9)]
    assert page_texts(spark, pages) == [f"Ingredients\n\ntext {i}" for i in range(9)]


def page_texts(spark, pages):
    """The main texts of pages of one host, in order."""
    rows = [(i, f"http://a.example.com/{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [x.text for x in sorted(found)]


def test_wrapper_finds_the_template_text(spark):
    pages = [f"<body><div id=top>Welcome</div><div id=text><p>{html.escape(t)}</p>" + "<p>more</p>" * n + "</div></body>" for n, t in enumerate(["x", "y & z", "w"])]
    assert page_texts(spark, pages) == ["x", "y & z\n\nmore", "w\n\nmore\n\nmore"]


def test_other_text_in_a_template_place_stays(spark):
    tops = ["Welcome"] * 99 + ["Closed today"]
    pages = [f"<body><div id=top>{top}</div><div id=text>text {i}</div></body>" for i, top in enumerate(tops)]
    assert page_texts(spark, pages) == [*[f"text {i}" for i in range(99)], "Closed today\n\ntext 99"]
    assert page_texts(spark, pages[:1] * 5) == ["Welcome\n\ntext 0"] * 5  # copies say nothing about the template


def test_template_text_inside_articles(spark):
    pages = [f"<body><article><h1>title {i}</h1><p>text {i}</p><div class=box>Read our paper</div><p>All rights reserved</p></article></body>" for i in range(9)]
    pages.append("<body><article><p>All rights reserved</p></article>outside</body>")
    assert page_texts(spark, pages) == [*[f"title {i}\n\ntext {i}" for i in range(9)], ""]


def test_surrogates(spark):
    # made-up people, numbers and keys
    text = "Mrs. Maria Lopez (maria.l@mail.example.com, +1 (212) 555-0134, 10.20.30.40) paid with 4111 1111 1111 1111, password=0123456789abcdef01"
    found = surrogates.replace_personal_data(documents(spark, [(1, text), (2, "again maria.l@mail.example.com"), (3, None), (4, "no data")]), b"key").collect()
    new = {x.doc_id: x.text for x in found}
    old_entities, new_entities = (list(surrogates.entities(t)) for t in (text, new[1]))
    assert [e[0] for e in old_entities] == [e[0] for e in new_entities] == ["name", "email", "phone", "address", "card", "secret"]
    assert not {e[1] for e in old_entities} & {e[1] for e in new_entities}
    assert new_entities[1][1] in new[2] and new[3] is None and new[4] == "no data"
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", new[1])[0].replace(" ", "")
    assert surrogates._check_digit_fits(card)
    short = {surrogates.surrogate("phone", f"{i:03}", b"key") for i in range(1000)}
    assert len(short) == 1000  # a permutation: nobody shares a surrogate


def test_long_entities_are_replaced_whole(spark):
    # made-up secrets: a token of 900 letters, longer ones, hex digits, and encoded data of a million letters
    draw = random.Random(2)
    token, longer, digits = ("".join(draw.choices(letters, k=k)) for letters, k in (("abcXYZ019", 900), ("abcXYZ019", 10_000), ("0123456789abcdef", 9_000)))
    texts = [f"token={token} end", f"secret={longer}", f"api_key={digits}", "QUJD" * 250_000, f"token={token}"]
    new = {x.doc_id: x.text for x in surrogates.replace_personal_data(documents(spark, list(enumerate(texts))), b"key").collect()}
    assert new[3] == texts[3] and new[0] == f"{new[4]} end"
    for i, name in enumerate(("token=", "secret=", "api_key=")):
        old, found = texts[i].removeprefix(name), new[i].removeprefix(name)
        assert len(old) == len(found) and sum(a == b for a, b in zip(old, found, strict=True)) < 0.5 * len(old)
        assert all(old[k : k + 12] != found[k : k + 12] for k in range(len(old) - 12))
    assert re.fullmatch("api_key=[0-9a-f]{9000}", new[2])


def test_a_person_keeps_one_surrogate(spark):
    # made-up people
    text = "Mrs. Maria Lopez met Dr. Anna von Braun. Mrs. Lopez left; Lopez and Maria (LOPEZ) wrote to Braun. A lopez is no name."
    new = surrogates.replace_personal_data(documents(spark, [(1, text), (2, "Lopez")]), b"key").collect()
    found = {x.doc_id: x.text for x in new}
    maria, lopez, anna, braun = re.fullmatch(r"Mrs\. (\w+) (\w+) met Dr\. (\w+) von (\w+)\. .*", found[1]).groups()
    assert found[1] == f"Mrs. {maria} {lopez} met Dr. {anna} von {braun}. Mrs. {lopez} left; {lopez} and {maria} ({lopez.upper()}) wrote to {braun}. A lopez is no name."
    assert not {maria, lopez, anna, braun} & {"Maria", "Lopez", "Anna", "Braun"} and found[2] == "Lopez"


def test_surrogates_that_collide_are_drawn_again(spark):
    # made-up people: 21 of one form, of which each is a possible surrogate of the others, and other scripts
    names = [f"{c}i" for c in "BCDFGHJKLMNPQRSTVWXYZ"] + ["O", "Bo", "Lo", "李", "王", "محمد"]
    rows = surrogates.replace_personal_data(documents(spark, [(i, f"Mr {name}") for i, name in enumerate([*names, *names])]), b"key").collect()
    new = {x.doc_id: x.text for x in rows}
    assert [new[i] for i in range(len(names))] == [new[i + len(names)] for i in range(len(names))]
    assert len(set(new.values())) == len(names) and not set(new.values()) & {f"Mr {name}" for name in names}
    assert all(x.n_replaced == 1 for x in rows)


@pytest.mark.parametrize(
    ("text", "kind", "entity"),
    [  # made-up credentials, numbers and people
        ("password=hunter2", "secret", "hunter2"),
        ("DB_PASSWORD: p@ss.word1, next", "secret", "p@ss.word1"),
        ("API_KEY=AbC123", "secret", "AbC123"),
        ('api_key = "two words"', "secret", "two words"),
        ('{"Token": "x1"}', "secret", "x1"),
        ("secret='s3'", "secret", "s3"),
        ("call 555-123-4567.", "phone", "5551234567"),
        ("call 030 1234567", "phone", "0301234567"),
        ("call (030) 123 45 67", "phone", "0301234567"),
        ("call 0171/1234567", "phone", "01711234567"),
        ("call 06 12 34 56 78", "phone", "0612345678"),
        ("Ms Chen came", "name", "chen"),
        ("Dr. von Braun came", "name", "von braun"),
        ("Herr Prof. Dr. Anna Groß-Meier kam", "name", "anna groß-meier"),
        ("Mr. J. O'Neil came", "name", "j. o'neil"),
    ],
)
def test_forms_of_personal_data(text, kind, entity):
    assert [x[:2] for x in surrogates.entities(text)] == [(kind, entity)]


def test_no_personal_data():
    for text in ("on 01.02.2024 12:30", 'password = ""', "Professor of law", "ISBN 0306406152", "Miss the bus", "pages 100-2000"):
        assert not [x[:2] for x in surrogates.entities(text)], text


def test_tool_calls(spark):
    calls = [(1, "a", 1, "f", '{"y": [2, {"b": 1, "a": 2}], "x": 1}', None), (1, "b", 3, "f", '{"x": "1", "z": 1}', "a"), (1, "c", 5, "g", "no json", "b"), (1, "d", 7, "f", "{}", "e"), (1, "e", 9, "f", '{"x": 1}', "d"), (1, "a", 11, "f", "{}", None), (None, "a", 1, "f", "{}", None)]
    results = [(1, "a", 2, "one"), (1, "b", 2, "two"), (2, "z", 1, "lost")]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame(calls, "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame(results, "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("f", {"x": "integer", "y": "array"}, ["x"])], "name string, types map<string, string>, required array<string>"),
    )
    rows = linked.collect()
    found = {(x.conv_id, x.call_id): x for x in rows if x.turn != 11}
    assert len(rows) == 8 and found[None, "a"].errors == ["missing argument x", "no identifier", "no result"]
    assert [x.errors for x in rows if x.turn == 11] == [["identifier used twice", "missing argument x", "no result"]]
    assert found[1, "a"].message == '{"arguments":{"x":1,"y":[2,{"a":2,"b":1}]},"id":"a","name":"f","result":"one"}'
    assert [found[1, c].depth for c in "abcde"] == [0, 1, 2, None, None]
    assert {c: found[1, c].errors for c in "abcde"} == {
        "a": ["identifier used twice"],
        "b": ["result before call", "unknown argument z", "wrong type of argument x"],
        "c": ["arguments are no JSON object", "no result", "unknown tool"],
        "d": ["circular dependency", "missing argument x", "no result"],
        "e": ["circular dependency", "no result"],
    }
    assert found[2, "z"].errors == ["result without call"] and json.loads(found[2, "z"].message)["result"] == "lost"


def test_tool_calls_that_reuse_an_identifier(spark):
    # a made-up chat that calls everything call_0; the second call gets no result, the last gets two
    calls = [(1, "call_0", turn, "f", f'{{"x": {turn}}}', "call_0" if turn > 1 else None) for turn in (1, 3, 5, 7)]
    results = [(1, "call_0", turn, content) for turn, content in [(2, "one"), (6, "five"), (8, "seven"), (9, "more")]]
    linked = tool_calls.link_tool_calls(
        spark.createDataFrame([*calls, calls[0]], "conv_id long, call_id string, turn long, name string, arguments string, after string"),
        spark.createDataFrame([*results, results[0]], "conv_id long, call_id string, turn long, content string"),
        spark.createDataFrame([("f", {"x": "integer"}, ["x"])], "name string, types map<string, string>, required array<string>"),
    )
    found = sorted((x.turn, x.depth, json.loads(x.message)["result"], x.errors) for x in linked.collect())
    twice = "identifier used twice"
    assert found == [(1, 0, "one", [twice]), (3, 1, None, [twice, "no result"]), (5, 2, "five", [twice]), (7, 3, "seven", [twice]), (9, None, "more", [twice, "result without call"])]


def test_pipeline_stages_take_empty_and_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = queries.table(spark, folder, "documents")
    odd = docs.limit(30).unionByName(docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes]))
    for rows in (docs.limit(0), odd):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, rows, folder).columns == docs.columns
            assert stage(spark, rows, folder).count() <= rows.count()
        corpus_pipeline.STAGES[-1][1](spark, rows, folder).count()
