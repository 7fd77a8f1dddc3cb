"""Personal data: patterns against plain expressions, trees on held-out texts.

All addresses and numbers are made up for the tests."""

import random
import re

import numpy as np

from alfaflow.llm import personal, trees
from alfaflow.llm.personal import Span

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(number: str) -> bool:
    total = 0
    for i, d in enumerate(reversed([int(c) for c in number])):
        total += d if i % 2 == 0 else (2 * d if d < 5 else 2 * d - 9)
    return total % 10 == 0


def plain_spans(text: str):
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                    or kind == "card" and 12 <= len(digits) <= 19 and luhn(digits)
                    or kind == "phone" and 9 <= len(digits) <= 15):
                found.append((kind, *m.span()))
    return sorted(found, key=lambda s: (s[1], list(PLAIN).index(s[0])))


def card(rng: random.Random) -> str:
    number = "4" + "".join(rng.choice("0123456789") for _ in range(14))
    return next(number + d for d in "0123456789" if luhn(number + d))


def test_patterns_equal_plain_expressions():
    rng = random.Random(5)
    bits = ["@", ".", "a", "b-c", "é", " ", "0", "12", "255", "256", "0007", "+", "-", "(", ")", "1.2.3.4", "x@y.z", "\n", "%"]
    for _ in range(20_000):
        text = "".join(rng.choice(bits) for _ in range(rng.randrange(25)))
        assert [tuple(s) for s in personal.pattern_spans(text)] == plain_spans(text), repr(text)
    for _ in range(200):
        text = f"pay {card(rng)} or 4{card(rng)} now"
        assert [tuple(s) for s in personal.pattern_spans(text)] == plain_spans(text)


def test_very_long_texts_take_linear_time():
    for text in ("1" * 2_000_000, "a" * 2_000_000 + "@", "@b.c" * 300_000, "1 " * 300_000, "+1" + "." * 1_000_000):
        personal.pattern_spans(text)
        assert sum(1 for _ in personal.proposals(text)) <= 10 * len(text)  # up to 19 spans a number


def texts(rng: random.Random, n: int):
    """Made-up texts with personal data, other numbers, or neither."""
    words = "the river bends toward an old stone mill near town".split()
    rows = []
    for i in range(n):
        body = [rng.choice(words) for _ in range(20)]
        body[5] = [lambda: card(rng), lambda: f"+1 ({rng.randrange(100, 999)}) 555-{rng.randrange(1000, 9999)}",
                   lambda: f"a{i}@mail.example.com", lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
                   lambda: str(rng.randrange(10 ** 15, 10 ** 16)), lambda: f"{rng.randrange(99)} {rng.randrange(9999)}",
                   lambda: "mill"][i % 7]()
        rows.append((i, " ".join(body), "clash"))
    return rows


def test_trees_add_what_patterns_miss_and_leave_clean_texts_alone(spark):
    rng = random.Random(9)
    docs = spark.createDataFrame(texts(rng, 1400), "doc_id long, text string, fixed string")
    detector = personal.learn_detector(docs)
    hidden, clean = [], []
    for i in range(100):
        other, own = str(rng.randrange(10 ** 15, 10 ** 16)), card(rng)
        if luhn(other):
            continue
        hidden.append((i, f"old mill {other} {own} near town", "x"))
        clean.append((1000 + i, f"old mill {other} near town {i}", "x"))
    odd = [(None, None, "x"), (2000, "", "x"), (2000, "", "x")]
    new = spark.createDataFrame(hidden + clean + odd, docs.schema)
    found = personal.find_personal_data(new, detector).collect()
    assert len(found) == len(hidden) + len(clean) + 3
    added = {r["doc_id"]: [tuple(s) for s in r["added"]] for r in found}
    caught = sum(added[i] == [("card", 26, 42)] for i, _, _ in hidden)
    assert caught >= 0.9 * len(hidden)
    assert not any(spans for i, spans in added.items() if i is None or i >= 1000)


def test_added_spans_overlap_no_other():
    x = np.array([personal.features("", Span("card", 0, 0))])
    everything = personal.Detector(trees.Trees(1.0, []), dict.fromkeys(personal.KINDS, 0.0))
    assert everything.model.log_odds(x) == 1.0
    text = "12 3456 7890 1234 5678 9012 a@b.c " * 50
    fixed = personal.pattern_spans(text)
    spans = sorted((s.start, s.end) for s in [*fixed, *everything.added(text, fixed)])
    fixed = sorted((s.start, s.end) for s in fixed)
    assert len(spans) > len(fixed)
    assert all(a[1] <= b[0] for a, b in zip(spans, spans[1:]) if a not in fixed or b not in fixed)


def test_without_examples_nothing_is_added(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal.learn_detector(none) is None
    assert personal.find_personal_data(none, None).count() == 0
    plain = spark.createDataFrame([(1, "no number"), (2, None)], none.schema)
    assert personal.learn_detector(plain) is None


def test_trees_learn_a_question_of_two_features():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(3000, 4))
    y = ((x[:, 0] > 0) != (x[:, 2] > 0.5)).astype(float)
    model = trees.fit(x[:2000], y[:2000])
    assert ((model.log_odds(x[2000:]) > 0) == y[2000:]).mean() > 0.95
