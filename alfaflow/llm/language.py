"""Language identification by rank-order profiles.

A profile lists n-grams of letters from the most frequent down.  A text's
language is the one whose profile ranks the text's own most frequent n-grams
most alike: the distance adds up how far each n-gram is out of place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alfaflow.llm.tokens import forget_encoders, strings

UNKNOWN = "und"
PROFILE_SIZE = 300
MAX_TRAIN_TEXTS = 2_000
PART_CHARS = 1 << 20


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter(map(str.isalpha, map(chr, range(0x110000))), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 1- to 3-grams of the lower-cased words, ascending, and counts.

    An n-gram is a number of 21 bits per code point; 0 stands for the edge of
    a word, which only the first and last place of an n-gram may hold.
    """
    found, counts = [], []
    text = (text or "").lower()
    for at in range(0, len(text), PART_CHARS):
        # A part sees one character to either side, so that cutting makes no word edges.
        end = at + PART_CHARS
        first, last = at == 0, end >= len(text)
        points = np.frombuffer(text[max(0, at - 1):end + 1].encode("utf-32-le"), np.uint32).astype(np.int64)
        points = np.concatenate([[0] * first, np.where(_letters()[points], points, 0), [0] * last]).astype(np.int64)
        keep = points > 0
        keep[1:] |= keep[:-1]
        keep[[0, -1]] = True
        points = points[keep]
        a, b, c = points[:-2], points[1:-1], points[2:]
        inner = b > 0
        # The last pair is the next part's first.
        pairs = ((points[:-1] << 21) | points[1:])[:None if last else -1]
        grams, n = np.unique(np.concatenate([b[inner], pairs[pairs > 0], ((a << 42) | (b << 21) | c)[inner]]),
                             return_counts=True)
        found.append(grams)
        counts.append(n)
    if len(found) == 1:
        return found[0], counts[0]
    grams, place = np.unique(np.concatenate([np.zeros(0, np.int64), *found]), return_inverse=True)
    return grams, np.bincount(place, np.concatenate([[], *counts]), len(grams)).astype(np.int64)


def profile(text: str | None, size: int = PROFILE_SIZE) -> np.ndarray:
    """The text's n-grams by falling frequency, ties by number."""
    grams, counts = ngrams(text)
    return grams[np.argsort(-counts, kind="stable")[:size]]


class Profiles(NamedTuple):
    """Ranks of all known n-grams in each language; ``size`` where missing."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def best(self, text: str | None) -> tuple[str, float]:
        """The nearest language and a score: 1 for an equal order, 0 for none
        in common.  A text without letters is of no known language."""
        own = profile(text, self.size)
        if not len(own) or not self.languages:
            return UNKNOWN, 0.0
        at = np.minimum(np.searchsorted(self.grams, own), len(self.grams) - 1)
        ranks = np.where(self.grams[at] == own, self.ranks[:, at], self.size)
        out_of_place = np.where(ranks < self.size, np.abs(ranks - np.arange(len(own))), self.size).sum(1)
        least = int(out_of_place.argmin())
        return self.languages[least], 1.0 - float(out_of_place[least]) / (len(own) * self.size)


def has_letter(text: str) -> Column:
    """Whether a text column holds a letter; false for null."""
    @F.arrow_udf("boolean")
    def check(texts: pa.Array) -> pa.Array:
        return pa.array([any(map(str.isalpha, t or "")) for t in strings(texts)], pa.bool_())
    return check(text)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE, max_texts: int = MAX_TRAIN_TEXTS,
                   seed: int = 3) -> Profiles:
    """Profiles from rows (text, lang); rows without either are ignored.

    Each language learns from about ``max_texts`` texts drawn at random, or
    from all if it has fewer.
    """
    labelled = labelled.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    rates = {r["lang"]: min(1.0, max_texts / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if not rates:
        return Profiles([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64), size)
    rate = F.element_at(F.create_map(*[F.lit(x) for pair in rates.items() for x in pair]), F.col("lang"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, langs = strings(batch.column("text")), strings(batch.column("lang"))
            for lang in sorted(set(langs)):
                grams, counts = ngrams("\n".join(t for t, x in zip(texts, langs, strict=True) if x == lang))
                yield pa.record_batch([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                                      ["lang", "gram", "n"])
    counts = labelled.where(F.rand(seed) < rate).mapInArrow(run, "lang string, gram long, n long")
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = (counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
           .withColumn("rank", F.row_number().over(order) - 1).where(F.col("rank") < size).collect())
    languages = sorted({r["lang"] for r in top})
    grams = np.array(sorted({r["gram"] for r in top}), np.int64)
    ranks = np.full((len(languages), len(grams)), size)
    for r in top:
        ranks[languages.index(r["lang"]), np.searchsorted(grams, r["gram"])] = r["rank"]
    return Profiles(languages, grams, ranks, size)


def predict_languages(docs: DataFrame, profiles: Profiles) -> DataFrame:
    """Add lang_pred and score to each row, from its whole text alone.

    Null texts and texts without a letter are ``und`` with score 0.  Columns
    that already bear the new names are replaced.
    """
    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def identify(texts: pa.Array) -> pa.Array:
        forget_encoders()
        found = [profiles.best(t) for t in strings(texts)]
        return pa.StructArray.from_arrays([pa.array([x for x, _ in found], pa.string()),
                                           pa.array([s for _, s in found], pa.float64())], ["lang_pred", "score"])
    others = [c for c in docs.columns if c not in ("lang_pred", "score")]
    return docs.select(*others, identify("text").alias("_found")).select(*others, "_found.*")
