"""Tokens, languages, quality, toxicity, personal data and web pages on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import tiktoken

from starloom.llm import bpe, language, pages, personal, quality, toxicity
from starloom.llm.labelled import labelled_sample

ODD = [(900, None), (901, ""), (902, " \n"), (903, "12 $$ --"), (904, "x" * 60_000), (905, "é " * 9000), (None, "ab cd"), (904, "x")]


def documents(spark, rows):
    """Documents with a further column whose name clashes with a result's."""
    return spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, source string, score string")


def test_tokens_match_the_reference_library(spark):
    ranks = bpe.vocabulary_file()
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    own = {token: i for i, token in enumerate(bpe.read_ranks(ranks))}
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=own, special_tokens={})
    rng = random.Random(1)
    letters = [*"ab 's  \n\té1½,.%", "\x1c", "　", " ", "中", "😀", " the", "  ", "'re"]
    rows = [(i, "".join(rng.choice(letters) for _ in range(rng.randint(0, 40)))) for i in range(400)] + ODD
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in bpe.encode_documents(table, ranks).collect()), key=repr)
    expected = [(i, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in rows]
    assert got == sorted(expected, key=repr)


def test_languages(spark):
    rng = random.Random(2)
    words = {"aa": ["the", "ship", "wind", "and"], "bb": ["der", "schnee", "und", "haus"], "cc": ["le", "beau", "jardin", "et"]}
    rows = [(i, " ".join(rng.choices(words[k], k=12)), k, "s") for i in range(90) for k in [sorted(words)[i % 3]]]
    table = documents(spark, rows + [(i, t, None, None) for i, t in ODD])
    filters = language.learn_filters(table.where("doc_id < 60"))
    got = {r.doc_id: r for r in language.identify(table, filters).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang, _ in rows)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902, 903))
    assert all(0 <= r.score <= 1 for r in got.values())
    untaught = language.identify(table, language.learn_filters(table.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_toxicity_needs_both_words_of_a_pair(spark):
    rng = random.Random(3)
    filler = [f"w{i}" for i in range(30)]
    rows = []
    for i in range(1200):  # "bad" and "group" are harmless alone, by the rule of this test
        extra = [["bad"], ["group"], ["bad", "group"], []][i % 4]
        own = rng.sample(filler, 6) + extra
        rng.shuffle(own)
        rows.append((i, " ".join(own), "aa", "s"))
    table = documents(spark, rows + [(i, t, None, None) for i, t in ODD])
    labels = spark.createDataFrame([(i, int(i % 4 == 2)) for i in range(1000)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(labelled_sample(table, labels, "toxic", 5000))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    right = sum((got[i] >= 0.5) == (i % 4 == 2) for i in range(1000, 1200))
    assert right >= 190
    assert all(0 <= score <= 1 for score in got.values())
    assert toxicity.learn_toxicity(labelled_sample(table, labels.limit(0), "toxic", 100)) is None
    assert {r.score for r in toxicity.score_toxicity(table, None).collect()} == {0.0}


def test_a_pair_counts_among_thousands_of_telling_terms(spark):
    rng = random.Random(5)
    telling = [f"{i:05d}"[::-1] for i in range(7500)]  # each in some texts of label 1 alone
    dealt = iter(telling * 5)
    rows, labels = [], []
    for i in range(9600):  # by the rule of this test, "bad" and "group" tell nothing alone, but together they do
        kind = i % 4
        own = [["bad"], ["group"], ["bad", "group"], []][kind] + rng.sample([f"f{k}" for k in range(40)], 5)
        if kind == 3:
            own += [next(dealt) for _ in range(15)]
        rng.shuffle(own)
        rows.append((i, " ".join(own), "aa", "s"))
        labels.append((i, int(kind >= 2)))
    table = documents(spark, rows)
    marks = spark.createDataFrame(labels[:9000], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(labelled_sample(table, marks, "toxic", 20_000))
    assert len(model.terms) > 7000
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table.where("doc_id >= 9000"), model).collect()}
    assert sum((got[i] >= 0.5) == label for i, label in labels[9000:] if i % 4 < 3) >= 430


def test_quality_shrinks_small_places(spark):
    rng = random.Random(4)

    def text(good):
        own = [f"{rng.choice('bdfgkl')}{rng.choice('aeiou')}{rng.choice('mnrst')}" for _ in range(40)]
        return " ".join(own) if good else " ".join(w + "$$$" for w in own)

    rows = [(i, text(i % 5 > 0), "aa", "big/one" if i % 5 else "bad/two") for i in range(400)] + [(500, text(True), "aa", "new")]
    table = documents(spark, rows + [(i, t, None, None) for i, t in ODD])
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(300)], "doc_id long, quality int")
    beta = quality.learn_quality(labelled_sample(table, labels, "quality", 5000))
    got = {r.doc_id: r for r in quality.document_scores(table, beta).collect()}
    assert all((got[i].score >= 0.5) == (i % 5 > 0) for i in range(400))
    assert got[0].prior < got[500].prior < got[1].prior
    kept = quality.keep_good(table, labels)
    assert kept.columns == table.columns
    assert {r.doc_id for r in kept.where("doc_id < 600").collect()} == {i for i, *_ in rows if i == 500 or i % 5}
    assert quality.keep_good(table, labels.limit(0)).count() == table.count()


# Addresses and numbers in this test are made up.
PRIVATE = ["write a.b@mail.example.org now", "card 4111 1111 1111 1111.", "at 10.0.0.7 or 300.1.1.1", "call +1 (212) 555-0123, or", "x@y z@ @q.r"]


def test_personal_data(spark):
    found = [[text[s.start : s.end] for s in personal.exact_spans(text)] for text in PRIVATE]
    assert found == [["a.b@mail.example.org"], ["4111 1111 1111 1111"], ["10.0.0.7"], ["+1 (212) 555-0123"], []]
    table = documents(spark, [(i, f"{t} {i} é", "aa", "s") for i, t in enumerate(PRIVATE * 60)] + [(i, t, None, None) for i, t in ODD])
    model = personal.learn_personal_data(table)
    exact, added = personal.find_spans("please write to jo.li (at) example dot org or call (212) 555-0123 today", model)
    assert not exact
    assert [s.kind for s in added] == ["email", "phone"]
    cleaned = {r.doc_id: r.text for r in personal.redact(table, model).collect()}
    assert cleaned[0] == "write [email] now 0 é"
    assert cleaned[900] is None
    assert personal.learn_personal_data(table.limit(0)) is None
    assert personal.personal_data(table, None).count() == table.count()


# Made-up numbers that stand next to each other.
@pytest.mark.parametrize(("text", "kind", "parts"), [
    ("415-555-0100 415-555-0101", "phone", ["415-555-0100", "415-555-0101"]),
    ("12 (415) 555-0100", "phone", ["(415) 555-0100"]),
    ("2024-05-01 415-555-0100", "phone", ["415-555-0100"]),
    ("4111111111111111 5500005555555559 " + "7 " * 40, "card", ["4111111111111111", "5500005555555559"]),
    ("12 10[.]0[.]0[.]7 12", "ip", ["10[.]0[.]0[.]7"]),
])
def test_numbers_next_to_others_are_proposed(text, kind, parts):
    proposed = {text[s.start : s.end] for s in personal.propose_spans(text) if s.kind == kind}
    assert proposed >= set(parts)


def test_numbers_without_a_prefix_in_the_corpus_are_no_counterexamples(spark):
    rng = random.Random(7)

    def number(form: str) -> str:  # made up
        return "".join(rng.choice("123456789") if c == "#" else c for c in form)

    forms = ["###-###-####", "0# ## ## ## ##", "(###) ###-####"]
    filler = ["river", "stone", "light", "of", "the", "old"]
    rows = []
    for i in range(500):
        own = [number("+1 (###) ###-####"), *(number(rng.choice(forms)) for _ in range(4)), number("2### stones")]
        rows.append((i, " ".join(f"{' '.join(rng.choices(filler, k=5))} {n}" for n in own), "aa", "s"))
    model = personal.learn_personal_data(documents(spark, rows))
    found = 0
    for i in range(300):
        planted = number(forms[i % 3])
        text = f"the old river {planted} of light"
        found += any(text[s.start : s.end] == planted for s in personal.find_spans(text, model)[1])
    assert found > 240
    assert not personal.find_spans("the old river 2024-05-01 of light", model)[1]


def test_overlaps_are_found_as_by_comparing_all_spans():
    rng = random.Random(6)
    spans = [personal.Span("card", a, a + rng.randint(1, 9)) for a in rng.choices(range(400), k=60)]
    occupied = personal.Occupied(spans[:30])
    taken = spans[:30]
    for span in spans[30:]:
        assert occupied.touches(span) == any(span.start < e.end and e.start < span.end for e in taken)
        if not occupied.touches(span):
            occupied.add(span)
            taken.append(span)


def test_pages(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["river", "stone", "light", "of", "the", "old."]) for _ in range(300)) for _ in range(20)]
    sources = [pages.build_page(texts, rng) for _ in range(60)]
    table = spark.createDataFrame([(i, f"u{i}", s) for i, s in enumerate(sources)] + [(97, None, None), (98, "u", ""), (99, "u", "<p")],
                                  "page_id long, url string, html string")
    trees = pages.learn_layouts(table)
    got = {r.page_id: r.text for r in pages.extract_pages(table, trees).collect()}
    right = wrong = 0
    for i, source in enumerate(sources):
        page = pages.parse(source)
        known, kept = pages.labels(page), set(got[i].split("\n"))
        for node, text, _ in page.blocks:
            right += (known[node] == 1) == (text in kept)
            wrong += (known[node] == 1) != (text in kept)
    assert right / (right + wrong) > 0.93
    assert got[97] == got[98] == got[99] == ""


def test_broken_markup_is_read():
    page = pages.parse("<div class='a>b'><p>One &amp; two<p>three<br>four<script>if (a<b) x()</script><ul><li>x<li>y</div>end &lt;")
    assert [text for _, text, _ in page.blocks] == ["One & two", "three four", "x", "y", "end <"]


def test_text_outside_the_body_belongs_to_it(spark):
    words = "The river runs past old stones, and light falls on the water. " * 5
    sources = [
        f"<title>T</title><h1>Title</h1>{words}<br>more text",
        f"First part, {words}<p>Second part, {words}",
        f"<html><head><meta charset=x><h1>Title</h1>{words}</body></html>more text",
        "only text",
    ]
    for source in sources:
        page = pages.parse(source)
        assert page.tags.count("body") == 1
        assert all(node and page.tags[node] != "head" for node, _, _ in page.blocks)
    trees = pages.learn_layouts(spark.createDataFrame([(i, s) for i, s in enumerate(sources)], "page_id long, html string"))
    for source, text in zip(sources, pages.main_texts(sources, trees), strict=True):
        assert text == "\n".join(words for _, words, _ in pages.parse(source).blocks)


@pytest.mark.parametrize("hidden", [
    '<svg class="icon"/>',
    '<svg class="icon"><title>x</title><path d="M0"/></svg>',
    '<svg class="icon"><path d="M0">',
    '<datalist><option value="a"></datalist>',
    "<select><option>x<option>y</select>",
    "<div><button></div>",
    "<template><div>x</div><svg/>y</template>",
    "<object><p>x</p></object>",
    "<canvas>",
])
def test_hidden_elements_end_where_they_should(hidden):
    for after in ("", "<svg></svg><option></option><button></button>"):
        page = pages.parse(f"<body>{hidden}<p>Article</p>{after}<p>More</p></body>")
        assert [text for _, text, _ in page.blocks] == ["Article", "More"]


@pytest.mark.parametrize("text", ["", "a", "a" * 50_000 + "@", "1" * 50_000, "+1" + " " * 50_000])
def test_long_runs_end_quickly(text):
    assert personal.exact_spans(text) == []
