"""Personal data in texts: fixed patterns, and spans that boosted trees add.

The patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers.  They miss some: a card number after another number, say, as both read as
one long number that fails the check digit.  So generators propose every span that
could be personal data, overlapping ones too.  Boosted trees judge them by their
format and by what stands around them.  They learn from the patterns' own finds
against all other proposals, and per kind a threshold is set on proposals that the
trees have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alfaflow.llm import trees
from alfaflow.llm.tokens import slices, strings

KINDS = ("email", "ip", "card", "phone")
# The part before an @ is looked up backwards, and numbers start where a run of
# digits does, so that no text takes time that grows with its square.
LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# What may be personal data: an @ between signs, or numbers with little between them.
BEFORE_AT = re.compile(r"[^\s@<>()\[\]{}\"',;:|]+$")
AFTER_AT = re.compile(r"@[^\s@<>()\[\]{}\"',;:|]{1,255}+")
LONGEST_LOCAL = 64
NUMBERS = re.compile(r"[0-9]++(?:[ ().-]{1,3}+[0-9]++)*+")
NUMBER = re.compile(r"[0-9]++")
MOST_DIGITS = 19

TRAIN_DOCUMENTS = 20_000
TRAIN_SPANS = 40_000
# Share of a kind's accepted proposals that must be the patterns' own, on held-out ones.
LEAST_PRECISION = 0.95
LEAST_SEEN = 10
AT_ONCE = 20_000


class Span(NamedTuple):
    """A stretch of a text in code points, end exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    """The check digit of a card number fits."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(NUMBER.findall(text))


def is_ip(text: str) -> bool:
    """Every part is at most 255."""
    return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in text.split("."))


def is_card(text: str) -> bool:
    digits = _digits(text)
    return 12 <= len(digits) <= 19 and passes_luhn(digits)


def is_phone(text: str) -> bool:
    return 9 <= len(_digits(text)) <= 15


def pattern_spans(text: str) -> list[Span]:
    """Finds of the fixed patterns, by start, then by kind as listed.

    Each kind is matched from the left without overlaps; a match that fails its
    test is dropped and not tried again in part.
    """
    found, free = [], 0
    if "@" in text:
        for m in DOMAIN.finditer(text):
            low = max(free, text.rfind("@", free, m.start()) + 1)
            begin = low + len(text[low:m.start()].rstrip(LOCAL))
            if begin < m.start():
                found.append(Span("email", begin, m.end()))
                free = m.end()
    for kind, pattern, fits in (("ip", IP, is_ip), ("card", CARD, is_card), ("phone", PHONE, is_phone)):
        found += [Span(kind, *m.span()) for m in pattern.finditer(text) if fits(m[0])]
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def proposals(text: str) -> Iterator[Span]:
    """Every span that could be personal data; many overlap."""
    if "@" in text:
        for m in AFTER_AT.finditer(text):
            local = BEFORE_AT.search(text[max(0, m.start() - LONGEST_LOCAL):m.start()])
            if local:
                yield Span("email", m.start() - len(local[0]), m.start() + len(m[0].rstrip(".!?")))
    for run in NUMBERS.finditer(text):
        if len(run[0]) < 7:
            continue
        ahead: list[tuple[int, int]] = []  # groups of digits that a span may still begin with
        for group in NUMBER.finditer(text, *run.span()):
            ahead.append(group.span())
            while sum(e - s for s, e in ahead) > MOST_DIGITS:
                ahead.pop(0)
            count = 0
            for i in range(len(ahead) - 1, -1, -1):
                start, end = ahead[i][0], ahead[-1][1]
                count += ahead[i][1] - start
                if count >= 12:
                    yield Span("card", start, end)
                if 9 <= count <= 15:
                    lead = text[max(0, start - 2):start]
                    yield Span("phone", start - (len(lead) - len(lead.rstrip("+("))), end)
                if len(ahead) - i == 4 and count <= 12:
                    yield Span("ip", start, end)


def features(text: str, span: Span) -> list[float]:
    """Format and surroundings of a span as numbers."""
    kind, start, end = span
    inside = text[start:end]
    groups = NUMBER.findall(inside) or [""]
    digits = "".join(groups)
    before, after = text[max(0, start - 12):start], text[end:end + 12]
    domain = inside.rpartition("@")[2].split(".")
    return [
        KINDS.index(kind), len(inside), len(digits), len(groups), max(map(len, groups)), len(groups[0]), len(groups[-1]),
        *(inside.count(c) for c in ".- ()+"), inside.startswith("+"), 12 <= len(digits) <= 19 and passes_luhn(digits),
        max(int(g[-4:] or 0) for g in groups) <= 255, len(domain), len(domain[-1]), inside.isascii(),
        sum(c.isalpha() for c in before), sum(c.isalpha() for c in after), before[-1:].isalnum(), after[:1].isalnum(),
        before.rstrip()[-1:] in (":", "="), "\n" in before, "\n" in after,
    ]


class Detector(NamedTuple):
    """Boosted trees, and the log-odds from which each kind is accepted."""

    model: trees.Trees
    thresholds: dict[str, float]

    def added(self, text: str, fixed: Iterable[Span]) -> list[Span]:
        """Accepted proposals that overlap none of ``fixed`` nor a surer one."""
        fixed = sorted((s.start, s.end) for s in fixed)
        starts, ends = np.array([s for s, _ in fixed], int), np.maximum.accumulate(np.array([e for _, e in fixed], int))
        sure = []
        for some in batched((s for s in proposals(text) if s.kind in self.thresholds), AT_ONCE):
            before = np.searchsorted(starts, [s.end for s in some], "left")  # fixed spans that begin before the end
            some = [s for s, n in zip(some, before) if n == 0 or ends[n - 1] <= s.start]
            if some:
                odds = self.model.log_odds(np.array([features(text, s) for s in some], float))
                sure += [(-o, s) for o, s in zip(odds, some) if o >= self.thresholds[s.kind]]
        taken: list[Span] = []
        reach = 2 * 255  # no proposal is longer
        by_cell: dict[int, list[Span]] = {}
        for _, s in sorted(sure):
            near = [t for cell in range(s.start // reach - 1, s.end // reach + 1) for t in by_cell.get(cell, ())]
            if all(t.end <= s.start or s.end <= t.start for t in near):
                taken.append(s)
                by_cell.setdefault(s.start // reach, []).append(s)
        return taken


def _proposed(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, label, x): every proposal with its features; label 1
    marks the patterns' own finds."""
    names = ["doc_id", "start", "end", "label", "x"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                ids = batch.column("doc_id").slice(at, len(texts)).to_pylist()
                at += len(texts)
                rows = ((i, s, text, fixed) for i, text in zip(ids, strings(texts)) if text
                        for fixed in [set(pattern_spans(text))] for s in proposals(text))
                for some in batched(rows, AT_ONCE):
                    yield pa.record_batch([
                        pa.array([r[0] for r in some]), pa.array([r[1].start for r in some]),
                        pa.array([r[1].end for r in some]), pa.array([int(r[1] in r[3]) for r in some]),
                        pa.array([list(map(float, features(r[2], r[1]))) for r in some])], names)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, end long, label long, x array<double>")


def learn_detector(docs: DataFrame, max_documents: int = TRAIN_DOCUMENTS, max_spans: int = TRAIN_SPANS) -> Detector | None:
    """Fit the trees on three quarters of the proposals of about ``max_documents``
    documents, and set each kind's threshold on the rest.

    Rows are drawn by hashes of doc_id and place, so the same documents give the
    same trees.  A kind whose held-out proposals never reach ``LEAST_PRECISION`` gets
    no threshold and adds nothing.  None without an example of both labels.
    """
    def drawn(df: DataFrame, share: float, *by: str) -> DataFrame:
        return df if share >= 1 else df.where(F.pmod(F.xxhash64(*by), F.lit(1_000_000)) < share * 1_000_000)

    sample = _proposed(drawn(docs, max_documents / max(1, docs.count()), "doc_id")).persist()
    try:
        rows = drawn(sample, max_spans / max(1, sample.count()), "doc_id", "start", "end").toPandas()
    finally:
        sample.unpersist()
    if rows["label"].nunique() < 2:
        return None
    rows["kind"] = [x[0] for x in rows["x"]]
    rows = rows.sort_values(["doc_id", "start", "end", "kind"], ignore_index=True)
    x, y = np.array(rows["x"].tolist()), rows["label"].to_numpy(float)
    held = np.random.default_rng(0).random(len(y)) < 0.25
    if len(set(y[~held])) < 2:
        return None
    model = trees.fit(x[~held], y[~held])
    thresholds = {}
    for number, kind in enumerate(KINDS):
        own = held & (x[:, 0] == number)
        odds = model.log_odds(x[own])
        order = np.argsort(-odds, kind="stable")
        right = np.cumsum(y[own][order])
        good = np.flatnonzero((right >= LEAST_PRECISION * np.arange(1, len(order) + 1)) & (right >= LEAST_SEEN))
        if len(good):
            thresholds[kind] = max(0.0, float(odds[order[good[-1]]]))
    return Detector(model, thresholds)


def find_personal_data(docs: DataFrame, detector: Detector | None) -> DataFrame:
    """(doc_id, fixed, added): spans of the patterns, and those that the detector
    adds, in every whole text.

    Spans are structs (kind, start, end) in code points, by start, then kind as in
    ``KINDS``.  Added ones overlap no other.  Null and empty texts have none.  Every
    input row gives one row.
    """
    names = ["doc_id", "fixed", "added"]
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in slices(batch.column("text")):
                fixed, added = [], []
                for text in strings(texts):
                    fixed.append(pattern_spans(text or ""))
                    added.append(sorted(detector.added(text, fixed[-1]), key=lambda s: (s.start, KINDS.index(s.kind)))
                                 if detector and text else [])
                yield pa.record_batch([batch.column("doc_id").slice(at, len(texts)), *(
                    pa.array([[s._asdict() for s in row] for row in rows], spans) for rows in (fixed, added))], names)
                at += len(texts)
    span = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, fixed {span}, added {span}")
