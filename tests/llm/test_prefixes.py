"""The conversation trie against a plain dictionary of prefixes."""

import hashlib
import random
import re

import pytest

from alfaflow.llm import prefixes

TURNS = "conv_id long, turn long, role string, text string, depth string"


def brute(talks: dict[int, list[tuple[str, str]]]):
    """Node rows of made-up conversations by walking every prefix."""
    nodes = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    rows = set()
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in nodes)]
        saved = sum((len(nodes[p]) - 1) * len(re.findall(r"[^ \t-\r]+", p[-1][1])) for p in below if p)
        ends = ",".join(str(c) for c in sorted(members) if len(talks[c]) == len(path))
        rows.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


def trie_rows(spark, talks, height):
    # The extra column's name is also one of the result's.
    rows = [(c, 10 * i + 3 if i else None, r or None, t or None, "x") for c, turns in talks.items()
            for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    trie = prefixes.conversation_trie(spark.createDataFrame(rows, TURNS), ids, height)
    got = trie.nodes.join(prefixes.ends_digest(trie.ends), ["conv_id", "depth"], "left").collect()
    nothing = hashlib.sha256(b"").hexdigest()
    return {(*tuple(r)[:7], r["ends_sha256"] or nothing) for r in got}, len(got)


@pytest.mark.parametrize("height", [2, 8])
def test_trie_equals_all_prefixes(spark, monkeypatch, height):
    monkeypatch.setattr(prefixes, "CHUNK_TURNS", 40)  # long conversations then span several chunks
    monkeypatch.setattr(prefixes, "IDS_PER_PART", 4)
    rng = random.Random(height)
    said = [("user", "one two"), ("assistant", "three"), ("user", ""), ("", "a\tb  c"), ("u", "serx")]
    talks = {c: [rng.choice(said[:2 + c % 4]) for _ in range(rng.randrange(6))] for c in range(60)}
    talks |= {100 + c: said * 4 for c in range(9)}  # copies
    talks[200], talks[201], talks[202] = said * 4 + [("user", "end")] * 17, [], said[:1] * 25
    got, count = trie_rows(spark, talks, height)
    assert got == brute(talks) and count == len(got)


def test_no_conversation_has_no_node(spark):
    trie = prefixes.conversation_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == 0 and trie.ends.count() == 0 and prefixes.ends_digest(trie.ends).count() == 0
