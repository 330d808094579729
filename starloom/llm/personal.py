"""Personal data in texts: exact formats, and boosted trees for everything written differently.

Four kinds are found by fixed formats, which always count: e-mail addresses, IP
addresses, payment cards (with a valid check digit) and telephone numbers that
begin with ``+``.  People also write ``name (at) host dot org`` or leave the
``+`` away.  Generators with high recall propose such spans, which may overlap;
boosted trees judge each by its format and its surroundings, and spans from the
calibrated threshold up are added, best first, where they touch no other.

The trees learn from the exact finds of a bounded sample of the corpus: rewritten in
such ways they are the positive examples.  Negative ones are parts of them, finds
whose digits were changed, made-up numbers of everyday use, and whatever in these
texts is surely harmless, such as dates and amounts.  All else in the texts may be
personal data and teaches nothing.

Null texts count as empty and hold nothing.  Places are code points, the end
exclusive.
"""

from __future__ import annotations

import random
import re
from bisect import bisect
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.boosting import BoostedTrees, train_trees

KINDS = ("email", "ip", "card", "phone")

#: Documents with exact finds from which the trees learn, at most about.
SAMPLE_DOCUMENTS = 1500

#: Examples that one document gives, chosen at random where it has more.
SAMPLE_EXAMPLES = 2000

#: Share of true finds that the threshold must reach on examples kept from training.
PRECISION = 0.995

LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Written-out e-mail addresses, from the sign for @ on.
SPELLED = re.compile(
    r"(?: ?[\[({<] ?(?:at|AT|@) ?[\])}>] ?| (?:at|AT) )[A-Za-z0-9-]+"
    r"(?:(?: ?[\[({<] ?(?:dot|DOT|\.) ?[\])}>] ?| (?:dot|DOT) |\.)[A-Za-z0-9-]+)+"
)
#: Groups of digits that may belong together, however many.
NUMBERS = re.compile(r"[0-9]++(?:[ ()\[\]./_-]{1,3}[0-9]++)*+")
GROUP = re.compile(r"[0-9]+")
CARD_DIGITS = range(13, 20)
PHONE_DIGITS = range(7, 16)
#: What stands between a span and a number next to it.
LEFT = re.compile(r"[0-9]([ ()\[\]./_-]{1,3})$")
RIGHT = re.compile(r"([ ()\[\]./_-]{1,3})[0-9]")
DATE = re.compile(r"(?<![0-9])(?:(?:19|20)[0-9]{2}([-/. ])[01]?[0-9]\1[0-3]?[0-9]|[0-3]?[0-9]([-/. ])[0-3]?[0-9]\2(?:19|20)[0-9]{2})(?![0-9])")
YEARS = re.compile(r"(?:1[5-9]|20)[0-9]{2}(?:[ ()\[\]./_-]{1,3}(?:1[5-9]|20)[0-9]{2})+")
CUE = re.compile(r"(?i)(mail|contact|write|tel|phone|call|fax|mobile|card|visa|credit|pay|ip|host|server|address)\W{0,3}(?:\w{1,6}\W{1,2})?$")


#: How telephone numbers are written within a country, each # being a digit.
PHONE_FORMS = (
    "(###) ###-####", "###-###-####", "###.###.####", "1-###-###-####", "(###)###-####", "### ### ####",
    "0# ## ## ## ##", "0#.##.##.##.##", "0#-##-##-##-##", "0## #### ####", "0### ### ####", "0#### ######", "(0##) #### ####",
    "0##/#######", "0###-#######", "0## ######", "0#-####-####", "0##-####-####", "0### ### ###", "### ## ## ##", "## ### ## ##",
    "8 (###) ###-##-##", "##### #####", "1## #### ####", "(##) #####-####", "## ## ## ##", "### ### ###",
)

#: Numbers of everyday use, each # being a digit: dates, times, amounts, versions, counters and book numbers.
PLAIN_FORMS = (
    "20##-0#-1# 1#:30:00", "20##/0#/1#", "1#.0#.20##", "0#/1#/19##", "19##-20##", "19## 19## 20##", "####0000", "########", "##########",
    "#.#.#.#.2024.1", "#.##.#", "#00 #00 #00 #00", "# # # # # # # # #", "## ## ## ## ## ## ## ##", "#.### #.### #.###", "978-#-##-######-#",
)


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a payment card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def fits_address(digits: str) -> bool:
    """Whether digits, however many, are a number up to 255."""
    digits = digits.lstrip("0")
    return len(digits) <= 3 and int(digits or 0) <= 255


def exact_spans(text: str) -> list[Span]:
    """Finds in the fixed formats, by kind and place."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            found.append(Span("email", start, end))
        at = text.find("@", max(at + 1, end))
    for m in IP.finditer(text):
        if all(map(fits_address, m[0].split("."))):
            found.append(Span("ip", *m.span()))
    for m in CARD.finditer(text):
        digits = digits_of(m[0]) if m.end() - m.start() < 40 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(Span("card", *m.span()))
    for m in PHONE.finditer(text):
        if 9 <= len(digits_of(m[0])) <= 15:
            found.append(Span("phone", *m.span()))
    return found


class Occupied:
    """Places that spans take up, kept as sorted stretches that touch nowhere, for quick tests in long texts."""

    def __init__(self, spans: list[Span]):
        self.starts: list[int] = []
        self.ends: list[int] = []
        for span in sorted(spans, key=lambda s: s.start):
            if self.ends and span.start < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], span.end)
            else:
                self.starts.append(span.start)
                self.ends.append(span.end)

    def touches(self, span: Span) -> bool:
        at = bisect(self.ends, span.start)
        return at < len(self.starts) and self.starts[at] < span.end

    def add(self, span: Span) -> None:
        """Take up a span that touches no other."""
        at = bisect(self.ends, span.start)
        self.starts.insert(at, span.start)
        self.ends.insert(at, span.end)


def number_spans(text: str, groups: list[tuple[int, int]]) -> Iterator[Span]:
    """Every run of neighbouring groups of digits that can be a card, a telephone number or an IP address.

    Cards need a valid check digit, and IP addresses four numbers up to 255.
    """
    for first, (start, _) in enumerate(groups):
        digits = ""
        for last in range(first, len(groups)):
            own, end = groups[last]
            if len(digits) + end - own >= CARD_DIGITS.stop:
                break
            digits += text[own:end]
            if len(digits) < 4:
                continue
            opened = start
            if text[start - 1 : start] == "+" or (text[start - 1 : start] in {"(", "["} and re.search(r"[)\]]", text[start:end])):
                opened -= 1
            if last - first == 3 and all(fits_address(text[a:b]) for a, b in groups[first : last + 1]):
                yield Span("ip", start, end)
            if len(digits) in CARD_DIGITS and passes_luhn(digits):
                yield Span("card", start, end)
            if len(digits) in PHONE_DIGITS:
                yield Span("phone", opened, end)


def propose_spans(text: str) -> list[Span]:
    """Places that may hold personal data in another form; they may overlap."""
    found = []
    for m in SPELLED.finditer(text):
        start = m.start()
        while start > 0 and text[start - 1] in LOCAL:
            start -= 1
        if start < m.start():
            found.append(Span("email", start, m.end()))
    for m in NUMBERS.finditer(text):
        if m.end() - m.start() >= 4:
            found += number_spans(text, [g.span() for g in GROUP.finditer(text, *m.span())])
    return found


def beside(gap: str, own: str) -> float:
    """How a span is set apart from the number next to it: 0 without one, 2 by a sign that it also holds, else 1."""
    return 0.0 if not gap else 1.0 + (gap in own)


def describe(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span as numbers."""
    own, digits = text[span.start : span.end], digits_of(text[span.start : span.end])
    groups = GROUP.findall(own)
    sizes = [len(g) for g in groups] or [0]
    before, after = text[max(0, span.start - 24) : span.start], text[span.end : span.end + 2]
    cue = CUE.search(before)
    left, right = LEFT.search(before), RIGHT.match(text, span.end)
    return [
        KINDS.index(span.kind),
        len(digits),
        len(groups),
        max(sizes),
        min(sizes),
        sizes[-1],
        sizes[0],
        sizes[len(sizes) // 2],
        float(digits[:1] == "0"),
        float(DATE.search(own) is not None),
        beside(left[1] if left else "", own),
        beside(right[1] if right else "", own),
        float(len(groups) == 4 and all(map(fits_address, groups))),
        float(12 < len(digits) < 20 and passes_luhn(digits)),
        own.count("."),
        own.count("-") + own.count(" "),
        own.count("(") + own.count("["),
        own.count("/") + own.count("_"),
        float(bool(re.search(r"[\[({<] ?(at|@)", own, re.I))),
        float(bool(re.search(r"[\[({< ](dot|\.)[\])}> ]", own, re.I))),
        float(len(own) - len(digits)),
        float(len(re.findall(r"[A-Za-z0-9]+", own)[-1])),
        float(before[-1:].isalnum()) + 2 * float(before[-1:] in {"+", "#", "$", "=", '"'}),
        float(after[:1].isalnum()) + 2 * float(after[:1] in {"%", "$", '"'}),
        float(cue is not None) + float(cue is not None and cue[1].lower() in {"tel", "phone", "call", "fax", "mobile"}),
    ]


def rewritten(kind: str, own: str, rng: random.Random) -> str:
    """A find written in one of the ways that the fixed formats miss."""
    digits = digits_of(own)
    if kind == "email":
        if rng.random() < 0.6:  # addresses without digits are as common
            own = re.sub(r"[0-9]+", lambda _: rng.choice(["", "ann", "x"]), own).lstrip(".")
        local, domain = own.split("@", 1)
        local = local or "me"
        at, dot = rng.choice([(" (at) ", "."), ("[at]", "[dot]"), (" at ", " dot "), ("(at)", "(dot)"), (" [at] ", " [dot] ")])
        return local + at + domain.replace(".", dot)
    if kind == "ip":
        numbers = [rng.choice([n, str(rng.randrange(256))]) for n in own.split(".")]
        return rng.choice(["[.]", "(.)", " . "]).join(numbers)
    if kind == "card":
        return rng.choice([".", "/", "_", "  "]).join(digits[i : i + 4] for i in range(0, len(digits), 4))
    left = iter(digits[::-1] * 2)
    return re.sub("#", lambda _: next(left), rng.choice(PHONE_FORMS))


def harmless(text: str, span: Span) -> bool:
    """Whether a proposed span is surely no personal data: a date, years, an amount, a version, or no host name."""
    own = text[span.start : span.end]
    if span.kind == "email":
        return not re.search(r"[^A-Za-z](?:[a-z]{2,}|[A-Z]{2,})$", own)
    if re.search(r"[$€£¥] ?$|\b(?:v|version|ISBN):? ?$", text[max(0, span.start - 9) : span.start], re.I) or re.match(r" ?[%$€£¥]", text[span.end : span.end + 2]):
        return True
    return bool(DATE.match(own) or YEARS.fullmatch(own))


def examples(text: str, rng: random.Random) -> Iterator[tuple[int, list[float], int]]:
    """Described spans made from the exact finds of a text, and whether each is personal data.

    Spans that overlap, of which at most one is right, share the number that comes first.
    """
    exact = exact_spans(text)
    for span in exact:
        around = text[max(0, span.start - 30) : span.start], text[span.end : span.end + 5]
        own = rewritten(span.kind, text[span.start : span.end], rng)
        other = re.sub(r"[0-9]", lambda _: rng.choice("0123456789"), own) if span.kind == "card" else None
        if other and passes_luhn(digits_of(other)):
            other = None
        plain = re.sub("#", lambda _: rng.choice("123456789"), rng.choice(PLAIN_FORMS))
        if span.kind == "email":
            host = text[span.start : span.end].split("@", 1)[1]
            plain = rng.choice(["look at this dot there", "was at home.Then", "met at noon dot com", f"us at {host}"])
        for written, label in ((own, 1), (other, 0), (plain, 0)):
            before, after = around
            if written is None:
                continue
            if span.kind != "email" and rng.random() < 0.4:  # numbers also stand next to each other
                if label and rng.random() < 0.3:
                    written = text[span.start : span.end].lstrip("+")
                near = rng.choice(["12", "7", "2024-05-01", "1999", "10:30", written, written])
                before, after = rng.choice([(f"{before}{near} ", after), (before, f" {near}{after}")])
            changed = before + written + after
            group = crc32(changed.encode("utf-8", "replace"))
            for proposed in propose_spans(changed):
                if proposed.start < len(before) + len(written) and proposed.end > len(before):
                    whole = abs(proposed.start - len(before)) <= 1 and abs(proposed.end - len(before) - len(written)) <= 1
                    valid = proposed.kind != "card" or passes_luhn(digits_of(written))
                    yield group, describe(changed, proposed), int(label and whole and proposed.kind == span.kind and valid)
    occupied = Occupied(exact)
    for span in propose_spans(text):
        if harmless(text, span) and not occupied.touches(span):
            yield crc32(text[max(0, span.start - 30) : span.end].encode("utf-8", "replace")), describe(text, span), 0


class PersonalDataModel(NamedTuple):
    trees: BoostedTrees
    threshold: float


def learn_personal_data(documents: DataFrame) -> PersonalDataModel | None:
    """Trees and their threshold, from a bounded sample of documents; None when it has no finds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, x, y = [], [], []
            for text in batch.column(0).to_pylist():
                rng = random.Random(len(text))
                own = list(examples(text, rng))
                for group, features, label in own if len(own) <= SAMPLE_EXAMPLES else rng.sample(own, SAMPLE_EXAMPLES):
                    groups.append(group)
                    x.append(features)
                    y.append(label)
            columns = [pa.array(groups, pa.int64()), pa.array(x, pa.list_(pa.float64())), pa.array(y, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, names=["example", "x", "y"])

    # Few documents hold such data: a plain test finds those worth sampling.
    likely = documents.where(F.col("text").rlike(r"@[A-Za-z0-9-]+\.|\+[0-9]|[0-9]{13}|[0-9]\.[0-9]+\.[0-9]+\.[0-9]"))
    count = likely.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(count, 1))
    # By id and text, so that many copies of one text are never chosen together.
    chosen = likely.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share * 1_000_000)
    rows = chosen.select("text").mapInArrow(run, "example long, x array<double>, y int").toArrow()
    y = rows["y"].to_numpy()
    if not y.any() or y.all():
        return None
    x = rows["x"].combine_chunks().flatten().to_numpy().reshape(len(y), -1)
    example = rows["example"].to_numpy()
    order = np.lexsort((*x.T, example))  # whatever order the tasks end in
    x, y, example = x[order], y[order], example[order]
    kept = example % 4 == 0
    if kept.all() or not kept.any():
        kept = np.arange(len(y)) % 4 == 0
    trees = train_trees(x[~kept], y[~kept], trees=100, depth=5)
    scores = trees.probabilities(x[kept])
    # Of spans that overlap only the best is ever taken, so only these count.  One that takes in
    # a digit too many or too few still marks personal data.
    held = np.isin(example[kept], example[y == 1])
    ranked = np.argsort(-scores, kind="stable")
    ranked = ranked[np.sort(np.unique(example[kept][ranked], return_index=True)[1])]
    precision = np.cumsum(held[ranked]) / np.arange(1, len(ranked) + 1)
    good = np.flatnonzero(precision >= PRECISION)
    threshold = scores[ranked[good[-1]]] if len(good) else 1.0
    return PersonalDataModel(trees, max(0.5, float(threshold)))


def find_spans(text: str, model: PersonalDataModel | None) -> tuple[list[Span], list[Span]]:
    """Exact finds, and those that the trees add, by kind and place."""
    exact = exact_spans(text)
    occupied = Occupied(exact)
    proposed = [s for s in propose_spans(text) if not occupied.touches(s)] if model else []
    if not proposed:
        return exact, []
    scores = model.trees.probabilities(np.array([describe(text, span) for span in proposed]))
    added: list[Span] = []
    for i in np.lexsort(([s.start - s.end for s in proposed], -scores)):  # of equals the longest
        span = proposed[i]
        if scores[i] >= model.threshold and not occupied.touches(span):
            occupied.add(span)
            added.append(span)
    return exact, sorted(added, key=lambda s: (KINDS.index(s.kind), s.start))


def personal_data(documents: DataFrame, model: PersonalDataModel | None) -> DataFrame:
    """``doc_id``, the ``exact`` finds and the ``added`` ones, each an array of kind, start and end."""
    shared = documents.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [find_spans(text.as_py() or "", shared.value) for text in batch.column(1)]
            lists = [pa.array([[s._asdict() for s in own[k]] for own in found], pa.list_(span)) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], names=["doc_id", "exact", "added"])

    spans = "array<struct<kind: string, start: int, end: int>>"
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id long, exact {spans}, added {spans}")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document of ``documents.parquet``: counts of exact finds and all places."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = personal_data(documents, learn_personal_data(documents))

    def listed(spans: str) -> F.Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    order = ", ".join(f"'{kind}'" for kind in KINDS)
    merged = f"""array_sort(concat(exact, added), (a, b) -> coalesce(nullif(
        sign(array_position(array({order}), a.kind) - array_position(array({order}), b.kind)), 0), sign(a.start - b.start))::int)"""
    return found.select(
        "doc_id",
        *(F.expr(f"size(filter(exact, s -> s.kind = '{kind}'))").cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed("exact"), 256).alias("base_sha256"),
        listed(merged).alias("spans"),
        F.size("added").cast("long").alias("n_added"),
    )


def redact(documents: DataFrame, model: PersonalDataModel | None) -> DataFrame:
    """The documents with every find in ``text`` replaced by its kind, as in ``[email]``; null stays null."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        exact, added = find_spans(text, shared.value)
        parts, end = [], 0
        for span in sorted(exact + added, key=lambda s: (s.start, -s.end)):
            if span.end > end:
                parts += [text[end : max(end, span.start)], f"[{span.kind}]" if span.start >= end else ""]
                end = span.end
        return "".join([*parts, text[end:]])

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        return texts.map(clean, na_action="ignore")

    return documents.withColumn("text", redacted("text"))
