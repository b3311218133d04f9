"""Phrases, repeated lines and spelling variants against plain versions, on small rows."""

import random
import re
from collections import Counter
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakeline.llm import phrases, repeated_lines, spelling
from lakeline.sources.lakehouse import shared_root

SCHEMA = "doc_id long, text string, lang string, phrase string, n int, lines string, word string"
NOTICE = "All rights reserved here"


@pytest.fixture(scope="module")
def documents(spark):
    texts = [
        (1, f"first line of one\n{NOTICE}\nshort\n{NOTICE}", "en"),
        (2, f"  {NOTICE.upper()}\t\nshort\nown line of two\r\n", "en"),
        (3, None, "en"),
        (4, "", None),
        (None, f"{NOTICE}\nonly without an id", None),
        (None, f"{NOTICE}\nonly without an id", None),
        (5, "éèêëéèêëé\néèêëéèêëéè\n \x0b", "fr"),
        (6, "éèêëéèêëé\nÉèêëéèêëéè\néèêëéèêëéè", "fr"),
        (7, "new york city hall, new york city\nnew york. york new; new\tyork  city hall" * 3, "en"),
        (7, "same id\nnew york city hall, new york city", "en"),
        (8, "new york city hall! " * 40 + "x" * 30_000, None),
        (9, "über größe grösse uber color colour colours " * 12 + "colór colou colr", "de"),
    ]
    return spark.createDataFrame([(*t, "clash", 1, "clash", "clash") for t in texts], SCHEMA).repartition(3).cache()


def lowered(text):
    return (text or "").encode().lower().decode()


def test_lines_go_where_an_earlier_document_has_them(spark, documents):
    rows = [(r.doc_id if r.doc_id is not None else float("inf"), r.text or "") for r in documents.collect()]
    key = lambda line: lowered(line.strip(" \t\n\v\f\r"))
    first = {}
    for doc_id, text in rows:
        for line in text.split("\n"):
            first[key(line)] = min(doc_id, first.get(key(line), doc_id))
    expected = []
    for doc_id, text in rows:
        lines = text.split("\n")
        keep = [line for line in lines if len(key(line)) < 10 or first[key(line)] >= doc_id]
        expected.append((doc_id, len(lines), len(lines) - len(keep), "\n".join(keep)))
    found = repeated_lines.drop_repeated_lines(documents).collect()
    assert sorted((r.doc_id if r.doc_id is not None else float("inf"), *r[1:]) for r in found) == sorted(expected)
    assert any(e[2] for e in expected)


def test_first_documents_are_found_across_batches(spark):
    """Rows of one hash that arrive in several batches keep their first document."""
    rows = spark.createDataFrame([(i, f"{NOTICE}\nline number {i} here\nline number {i % 50} here") for i in range(300)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in repeated_lines.drop_repeated_lines(rows.repartition(30)).collect()}
    assert found[0] == f"{NOTICE}\nline number 0 here\nline number 0 here"
    assert all(found[i] == f"line number {i} here\nline number {i} here" for i in range(1, 50))
    assert all(found[i] == f"line number {i} here" for i in range(50, 300))


def plain_collocations(rows, least, top):
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = lang if lang is not None else "und"
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered(text)):
            words = re.findall("[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for size in range(1, 5):
                counts.setdefault(lang, Counter()).update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = []
    for lang, f in counts.items():
        known = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        hidden = {q[i:j] for q, b in known.items() for i, j in combinations(range(len(q) + 1), 2) if 1 < j - i < len(q) and 100 * b >= 80 * known[q[i:j]]}
        scored = []
        for p in known.keys() - hidden:
            score, cut = min((2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        result += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)]
    return result


@pytest.mark.parametrize("least, top", [(2, 2000), (3, 4)])
def test_collocations_equal_a_plain_count(spark, documents, least, top):
    expected = plain_collocations([(r.text, r.lang) for r in documents.collect()], least, top)
    found = phrases.collocations(documents, least=least, top=top)
    assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert len(expected) > 5


def test_rare_phrases_take_less_room_than_their_texts(spark):
    # The texts are made up so that all words are frequent and nearly all phrases rare.
    texts = [(" ".join(random.Random(i).choices([f"w{n}" for n in range(200)], k=5000)) + ". new york city", "en") for i in range(40)]
    folder = Path(shared_root(spark).removeprefix("file:"))
    before = set(folder.rglob("*"))
    counts, _ = phrases.frequent_phrases(spark.createDataFrame(texts, "text string, lang string").coalesce(2), least=30, longest=4)
    assert {r.phrase for r in counts.filter("words > 1").collect()} == {"new york", "york city", "new york city"}
    assert 0 < sum(f.stat().st_size for f in set(folder.rglob("*")) - before if f.is_file()) < sum(len(text) for text, _ in texts)


def one_edit(a, b):
    a, b = sorted((a, b), key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a[:i] + a[i + 1 :] == b for i in range(len(a))) and len(a) == len(b) + 1


def test_spelling_variants_equal_a_plain_comparison(spark):
    # Words and counts are made up so that chains of forms and ties occur.
    words = {"abcdef": 1000, "abcdeg": 100, "abcdgg": 10, "abcddd": 7, "bbcdef": 100, "abcdeff": 3, "aabcdef": 3, "éabcde": 60, "éabcdé": 11}
    words |= {"mississippi": 50, "missisippi": 5, "misissippi": 5, "ississippi": 10, "mississipp": 9, "q" * 3000: 90, "q" * 2999 + "r": 4, "q" * 2999: 5}
    near = {w: [o for o in words if o != w and one_edit(w, o)] for w in words}
    form = {w: min(o, key=lambda x: (-words[x], x)) for w, o in near.items() if o}
    form = {w: o for w, o in form.items() if words[o] >= 5 * words[w]}

    def root(word):
        return root(form[word]) if word in form else word

    rows = spark.createDataFrame([(w, n, "clash") for w, n in words.items()], "word string, n long, near string")
    found = {r.word: (r.n, r.form, r.form_n, r.n_near, r.root) for r in spelling.spelling_variants(rows).collect()}
    assert found == {w: (n, form.get(w), words[form[w]] if w in form else None, len(near[w]), root(w)) for w, n in words.items()}
    assert root("abcdgg") == "abcdef"


def test_words_are_counted_by_their_letters(spark, documents):
    counts = Counter(w for r in documents.collect() for w in re.findall("[a-zÀ-ÿ]+", lowered(r.text)))
    expected = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 2}
    assert {r.word: r.n for r in spelling.count_words(documents, shortest=5, least=2).collect()} == expected


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert repeated_lines.drop_repeated_lines(none).isEmpty()
    assert phrases.collocations(none).isEmpty()
    assert spelling.spelling_variants(spelling.count_words(none)).isEmpty()
