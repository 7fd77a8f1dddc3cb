"""Corpus operators against brute-force versions and exact round trips, on
small made-up tables that hold nulls, empty and long texts, ties and repeats."""

import hashlib
import io
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from tokenizers import Tokenizer

from alfaflow.llm import jobs, language, mixing, parsing, planes, projections, quality, repeats, sharding, simhash
from alfaflow.llm.packing import solve
from alfaflow.llm.staging import arrow_uri, stage
from alfaflow.llm.tokens import Encoder, tokenizer_path

WORDS = {"en": "the of and that with this from house water light", "fr": "les des une dans pour avec maison lumière été où"}


def made_up_rows(count=60, seed=1):
    """Invented texts that share sentences, with copies, blanks and nulls."""
    rng = random.Random(seed)
    shared = [" ".join(rng.choices(WORDS["en"].split(), k=20)) for _ in range(4)]
    rows = []
    for i in range(count):
        lang = rng.choice(["en", "fr"])
        text = " ".join([*rng.choices(WORDS[lang].split(), k=rng.randrange(5, 80)), rng.choice(shared)])
        rows.append((i * 3, text, lang, rng.choice(["a", "b", None])))
    odd = [None, "", " \n ", "42 !!", "é" * 70, rows[0][1], rows[0][1], "word " * 9_000]
    return [*rows, *((1_000 + i, t, None, "a") for i, t in enumerate(odd))]


def collect(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("job", [
    jobs.uniform_shards, jobs.document_languages, jobs.repeated_passages, jobs.source_mix, jobs.simhash_groups,
    jobs.packed_sequences, jobs.token_id_files])
def test_an_empty_table_gives_an_empty_result(spark, documents, job):
    assert job(spark, documents([])).count() == 0


def test_shards_have_exact_sizes_and_gapless_slots(spark, documents):
    rows = made_up_rows() + [(0, "again", "en", "a")]
    found = jobs.uniform_shards(spark, documents(rows)).collect()
    assert sorted(r["doc_id"] for r in found) == sorted(r[0] for r in rows)
    sizes = [sorted(r["slot"] for r in found if r["shard"] == s) for s in range(8)]
    assert all(slots == list(range(len(slots))) for slots in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 1


def test_shards_when_reads_group_files_differently(spark, documents):
    found = sharding.shard_rows(spark.read.parquet(f"{documents(made_up_rows())}/documents.parquet"), shards=3)
    expected = collect(found.select("shard", "slot", "doc_id"))
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert collect(found.select("shard", "slot", "doc_id")) == expected
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_communication_matrix_keeps_both_sums_and_the_right_mean():
    parts, shards = [5, 0, 40, 3_000_000_000], [1_000_000_015, 1_000_000_015, 1_000_000_015]
    matrix = sharding.communication_matrix(parts, shards, seed=1)
    assert [sum(row) for row in matrix] == parts and [sum(c) for c in zip(*matrix, strict=True)] == shards
    draws = [sharding.communication_matrix([6, 6], [6, 6], seed=s)[0][0] for s in range(2_000)]
    assert abs(np.mean(draws) - 3) < 0.1 and abs(np.var(draws) - 6 * 0.25 * 6 / 11) < 0.1


@pytest.mark.parametrize("rows_per_index", [repeats.ROWS_PER_INDEX, 3])
def test_repeated_passages_match_a_scan_of_all_substrings(spark, documents, monkeypatch, rows_per_index):
    monkeypatch.setattr(repeats, "ROWS_PER_INDEX", rows_per_index)
    rows = made_up_rows()
    first, expected = {}, []
    data = {i: (t or "").encode() for i, t, *_ in rows}
    for i, b in sorted(data.items()):
        for s in range(len(b) - 49):
            first.setdefault(b[s:s + 50], i)
    for i, b in data.items():
        gone = np.zeros(len(b) + 1, bool)
        for s in range(len(b) - 49):
            if first[b[s:s + 50]] < i:
                gone[s:s + 50] = True
        kept = bytes(np.frombuffer(b, np.uint8)[~gone[:-1]])
        expected.append((i, len(b), int(gone.sum()), int((gone[1:] < gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    assert collect(jobs.repeated_passages(spark, documents(rows))) == sorted(expected)


def test_repeated_passages_when_reads_group_files_differently(spark, documents):
    folder = documents(made_up_rows())
    expected = collect(jobs.repeated_passages(spark, folder))
    found = jobs.repeated_passages(spark, folder)
    spark.conf.set("spark.sql.files.minPartitionNum", "1")
    try:
        assert collect(found) == expected
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_simhash_groups_match_all_pairs(spark, documents):
    found = {r["doc_id"]: r for r in jobs.simhash_groups(spark, documents(made_up_rows())).collect()}
    prints = {i: int(r["fingerprint"], 16) for i, r in found.items()}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2) for i in prints}
    assert {i: r["component_id"] for i, r in found.items()} == group
    assert prints[1_000] == prints[1_001] == 0  # null and empty texts


def test_simhash_counts_the_bits_of_all_shingles():
    for text in ["", "One", "one TWO", "a b c d a b c d", "\u00c9t\u00e9 x\ty\nz \u00e9t\u00e9"]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text, 3) == expected


def test_simhash_lookups_are_never_broadcast(spark, monkeypatch):
    prints = stage(spark.createDataFrame([(i << 40 | i,) for i in range(300)], "fingerprint long"), "prints")
    plans = []

    def spy(df, label):
        df.collect()  # the plan is final only then
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, label)
    monkeypatch.setattr(simhash, "stage", spy)
    simhash.near_links(prints)
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]


def test_near_copies_of_a_corpus_are_found_without_broadcast_lookups(spark, monkeypatch, documents):
    import corpus_pipeline
    plans = {}

    def spy(df, label):
        df.collect()  # the plan is final only then
        plans[label] = df._jdf.queryExecution().executedPlan().toString()
        return stage(df, label)
    monkeypatch.setattr(simhash, "stage", spy)
    folder = documents(made_up_rows())
    kept = corpus_pipeline.keep_one_of_near_copies(spark, jobs.read(spark, folder, "documents"), folder)
    assert 0 < kept.count() < len(made_up_rows())
    assert "BroadcastHashJoin" not in plans["near-fingerprints"]


@pytest.mark.parametrize("max_sharing", [simhash.MAX_SHARING, 3, 0])
def test_crowded_segments_lose_no_link(spark, max_sharing):
    """Made-up fingerprints: chains that drift by two bits, one half of which
    many others share, and both ends of the range of longs."""
    rng = random.Random(5)
    prints = {0, (1 << 64) - 1, 1 << 63, (1 << 63) | 3}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(12):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(value)
    crowd = rng.getrandbits(32)
    prints |= {crowd << 32 | rng.getrandbits(9) << 7 for _ in range(120)}
    group = {x: x for x in prints}
    near = {x: [y for y in prints if (x ^ y).bit_count() <= 2] for x in prints}
    for _ in range(40):
        group = {x: min(group[y] for y in near[x]) for x in prints}
    rows = [(x - (1 << 64) if x >> 63 else x,) for x in prints]
    links = simhash.near_links(spark.createDataFrame(rows, "fingerprint long"), 2, max_sharing).collect()
    found = {x: x for x in prints}
    ends = [(a % (1 << 64), b % (1 << 64)) for a, b in links]
    assert all((a ^ b).bit_count() <= 2 for a, b in ends)
    for _ in prints:
        before = dict(found)
        for a, b in ends:
            found[a] = found[b] = min(found[a], found[b])
        if found == before:
            break
    assert found == group


def test_vectors_link_as_in_the_full_matrix(spark, tmp_path):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    rows = [(i, (base[i % 30] + rng.normal(scale=0.05, size=16)).astype(np.float32).tolist()) for i in range(150)]
    odd = [rows[0][1], rows[0][1], None, [0.0] * 16, [float("nan")] * 16, [None] * 16, []]
    rows += [(1_000 + i, v) for i, v in enumerate(odd)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: r for r in projections.near_duplicate_vectors(df).collect()}
    x = np.array([v for _, v in rows[:152]], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = (x @ x.T >= 0.95).sum(1) - 1
    assert [found[i]["n_links"] for i, _ in rows[:152]] == links.tolist()
    assert found[1_000]["component_id"] == found[0]["component_id"] == 0 and not found[1_000]["kept"]
    assert all(tuple(found[i]) == (i, 0, i, True) for i in range(1_002, 1_007))


def test_pairs_inside_a_dense_group_are_found(spark):
    """All vectors have a cosine near 0.8 to each other; made-up pairs barely link."""
    rng = np.random.default_rng(8)
    x = np.sqrt(0.2) * rng.normal(size=(12_000, 64)) / 8
    x[:, 0] += np.sqrt(0.8)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    aside = rng.normal(size=(500, 64))
    aside -= (aside * x[:500]).sum(1, keepdims=True) * x[:500]
    x[500:1_000] = 0.953 * x[:500] + np.sqrt(1 - 0.953 ** 2) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    df = spark.createDataFrame(list(enumerate(x.tolist())), "vec_id long, embedding array<double>")
    found = {r["vec_id"]: r["component_id"] for r in projections.near_duplicate_vectors(df).collect()}
    assert np.mean([found[i] == found[i + 500] for i in range(500)]) >= 0.99


def test_mix_gives_each_source_its_target(spark, documents):
    rows = made_up_rows()
    found = {r["doc_id"]: r for r in jobs.source_mix(spark, documents(rows)).collect()}
    total = sum(r["size"] for r in found.values())
    targets = {}
    for i, text, _, source in rows:
        r = found[i]
        assert r["size"] == len((text or "").split()) and r["taken"] <= 3 * r["size"]
        targets.setdefault(source, [r["target"], 0])[1] += r["taken"]
    assert all(abs(target - taken) <= 1 for target, taken in targets.values())
    assert abs(sum(t for t, _ in targets.values()) - total) < 1e-6 * total


def test_every_stretch_of_the_mix_holds_the_sources_in_their_shares(spark):
    rng = random.Random(9)
    rows = [(i, "w " * rng.randrange(1_000, 9_000), "abc"[i % 3]) for i in range(150)]
    df = spark.createDataFrame([*rows, (900, None, "a"), (901, "", None)], "doc_id long, text string, source string")
    found = mixing.mixed_documents(df).collect()
    assert all((r["slots"] is None) == (r["taken"] == 0) for r in found)
    assert all(len(r["slots"]) == -(-r["taken"] // r["size"]) for r in found if r["taken"])
    source, total = {i: s for i, _, s in rows}, sum(r["size"] for r in found)
    targets = {source[r["doc_id"]]: r["target"] for r in found if r["size"]}
    begun = sorted((slot, source[r["doc_id"]], min(r["size"], r["taken"] - n * r["size"]))
                   for r in found for n, slot in enumerate(r["slots"] or []))
    words = dict.fromkeys(targets, 0)
    for _, own, size in begun:
        words[own] += size
        done = sum(words.values())
        # Off by at most what a document of each source, cut into blocks, holds.
        assert all(abs(words[s] - targets[s] * done / total) < 3 * 10_000 for s in words)


def test_packing_never_overfills_and_stays_near_the_bound():
    rng = random.Random(3)
    for _ in range(50):
        capacity = rng.randrange(1, 60)
        counts = {n: rng.randrange(9) for n in rng.sample(range(1, capacity + 1), rng.randrange(1, capacity + 1))}
        bins = {}
        for p in solve(counts, capacity):
            for i in range(p.count):
                bins.setdefault(p.first_sequence + i, []).append((p.offset, p.length))
        assert sorted(n for b in bins.values() for _, n in b) == sorted(n for n, c in counts.items() for _ in range(c))
        for places in bins.values():
            ends = [0, *np.cumsum([n for _, n in sorted(places)])]
            assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= capacity
        # Lower bound: pieces over half fill a sequence each; those of at
        # least k overflow what room the others leave.
        large = {n: c for n, c in counts.items() if 2 * n > capacity}
        bound = max(sum(large.values()) + max(0, -(-(
            sum(n * c for n, c in counts.items() if k <= n <= capacity - k)
            - capacity * sum(c for n, c in large.items() if n <= capacity - k)) // capacity))
            for k in range(capacity // 2 + 1))
        assert len(bins) <= 11 / 9 * bound + 1


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_encoding_equals_plain_encoding(name):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab  \n\t'.,!s1é ", k=14)) for _ in range(3_000)]
    texts += ["", None, "x <|endoftext|> y", "ab<|endoftext|>.c  <|endoftext|>", "<|startoftext|>x", "endoftext|> <|"]
    encoder = Encoder(open(tokenizer_path(name), encoding="utf-8").read())
    ids, sizes = encoder.encode(pa.array(texts))
    fresh = Tokenizer.from_file(tokenizer_path(name))
    plain = [fresh.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == list(map(len, plain)) and ids.tolist() == [i for p in plain for i in p]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_remembered_words_take_little_memory(name):
    encoder = Encoder(open(tokenizer_path(name), encoding="utf-8").read())
    words = [f"{i:x}".translate(str.maketrans("0123456789", "ghijklmnop")) for i in range(2**20, 2**20 + 60_000)]
    texts = [*(" ".join(words[i::100]) for i in range(100)), "zero\0end, it's. a\0<|endoftext|>b", "\0 x,\0 (y)", None]
    tracemalloc.start()
    try:
        ids, sizes = encoder.encode(pa.array(texts))
        held = tracemalloc.get_traced_memory()[0] - ids.nbytes - sizes.nbytes
    finally:
        tracemalloc.stop()
    assert held < 60 * len(words)
    again, _ = encoder.encode(pa.array(texts))  # now from memory
    fresh = [e.ids for e in Tokenizer.from_file(tokenizer_path(name)).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    assert sizes.tolist() == list(map(len, fresh))
    assert ids.tolist() == again.tolist() == [i for own in fresh for i in own]


@pytest.mark.parametrize(("path", "expected"), [
    ("/lake/x", "/lake/x"), ("file:///lake/x", "file:///lake/x"), ("s3a://lake/x y", "s3://lake/x y"),
    ("s3n://lake/x", "s3://lake/x"), ("s3://lake/x", "s3://lake/x"), ("gs://lake/x", "gs://lake/x"),
    ("hdfs://host:8020/x", "hdfs://host:8020/x"), ("dbfs:/lake/x", "/dbfs/lake/x")])
def test_arrow_knows_the_paths_of_spark(path, expected):
    assert arrow_uri(path) == expected


def test_plane_files_give_back_all_ids(spark, documents):
    buffer, rng = io.BytesIO(), np.random.default_rng(5)
    writer, ids = planes.PlaneWriter(buffer, block_ids=7), rng.integers(0, 2 ** 32, 40).astype(np.uint32)
    writer.add(np.array([1, 2]), np.array([0, 30]), ids[:30])
    writer.add(np.array([3]), np.array([10]), ids[30:])
    assert writer.close() == (3, 40)
    parts = list(planes.read_planes(buffer, buffer.tell()))
    assert np.concatenate([p[0] for p in parts]).tolist() == [1, 2, 3]
    assert np.concatenate([p[2] for p in parts]).tolist() == ids.tolist()
    rows = made_up_rows()
    encoder, start, expected = Encoder(open(tokenizer_path("word_bpe_49k.json"), encoding="utf-8").read()), 0, []
    for i, text, *_ in sorted(rows):
        own = np.array([*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected.append((i, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert collect(jobs.token_id_files(spark, documents(rows))) == expected


def test_languages_of_held_out_texts(spark, documents):
    rows = made_up_rows(200)
    found = {r["doc_id"]: r for r in jobs.document_languages(spark, documents(rows)).collect()}
    known = [(found[i]["lang_pred"], lang) for i, _, lang, _ in rows if lang and found[i]["held_out"]]
    assert len(known) > 20 and np.mean([a == b for a, b in known]) >= 0.95
    assert {found[1_000 + i]["lang_pred"] for i in range(4)} == {language.UNKNOWN}


def test_long_texts_have_the_same_ngrams_in_parts(monkeypatch):
    rng = random.Random(10)
    texts = ["".join(rng.choices("abcé  .1", k=rng.randrange(40))) for _ in range(300)]
    whole = [language.ngrams(t) for t in texts]
    for size in (1, 2, 7):
        monkeypatch.setattr(language, "PART_CHARS", size)
        for text, (grams, counts) in zip(texts, whole, strict=True):
            own, n = language.ngrams(text)
            assert own.tolist() == grams.tolist() and n.tolist() == counts.tolist()


def test_ngrams_match_a_plain_count():
    text = "Ab, été  b1"
    expected = {}
    for word in ["ab", "été", "b"]:
        edged = f"\0{word}\0"
        grams = [*word, *(edged[i:i + 2] for i in range(len(edged) - 1)), *(edged[i:i + 3] for i in range(len(word)))]
        for gram in grams:
            number = 0
            for letter in gram:
                number = number << 21 | ord(letter)
            expected[number] = expected.get(number, 0) + 1
    grams, counts = language.ngrams(text)
    assert dict(zip(grams.tolist(), counts.tolist(), strict=True)) == expected


def test_fingerprints_tell_edited_from_other_texts():
    rng = random.Random(6)
    one, other = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(400)) for _ in range(2))
    texts = pa.array([one, one[:2_100] + other[:700], other, "moved " + one, None, "", one])
    prints = [s.tobytes().hex() for s in parsing.signatures(texts)]
    assert prints[0] == prints[6] and prints[4] == prints[5] == ""
    assert parsing.likeness(prints[0], prints[1]) > 0.4 > 0.1 > parsing.likeness(prints[0], prints[2])
    assert parsing.likeness(prints[0], prints[3]) > 0.8
    assert parsing.likeness("", "") == 1 and parsing.likeness("", prints[0]) == 0


def test_documents_are_compared_with_the_next_one(spark, monkeypatch):
    monkeypatch.setattr(parsing, "DOCS_PER_BLOCK", 7)
    rng = random.Random(2)
    texts = {i * 3: rng.choice([None, "", "é", "same words again " * 9, " ".join(rng.choices(WORDS["en"].split(), k=300))])
             for i in range(60)}
    texts[100] = " ".join(rng.choices(WORDS["en"].split(), k=60_000))  # longer than a slice
    for some in (texts, {5: "only one"}, {}):
        df = spark.createDataFrame([(i, t, "clash") for i, t in some.items()], "doc_id long, text string, n_chars string")
        found = {r["doc_id"]: r for r in parsing.compare_with_next(df, lambda a, b: a[:-2] + b[:5]).collect()}
        order = sorted(some)
        assert sorted(found) == order
        for own, following in zip(order, order[1:] + order[:1]):
            text, later = some[own] or "", some[following] or ""
            edited = text[:-2] + later[:5]
            one, two, three = (s.tobytes().hex() for s in parsing.signatures(pa.array([text, edited, later])))
            assert tuple(found[own]) == (own, len(text), one, hashlib.sha256(edited.encode()).hexdigest(), two,
                                         parsing.likeness(one, two), parsing.likeness(one, three))


def test_quality_of_held_out_texts(spark, documents):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        mark = " " if i % 3 else "$$ "
        rows.append((i, mark.join(rng.choices(WORDS["en"].split(), k=40)), "en", "a"))
    folder = documents([*rows, (900, None, None, None), (901, "", "en", "a")])
    spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(300)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{folder}/labels.parquet")
    found = {r["doc_id"]: r for r in jobs.document_quality(spark, folder).collect()}
    held = [(found[i]["predicted"], int(i % 3 > 0)) for i in range(300) if found[i]["held_out"]]
    assert np.mean([a == b for a, b in held]) >= 0.95 and len(found) == 302
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert quality.score_quality(spark.createDataFrame([(1, [0.0] * 32)], "doc_id long, vector array<float>"),
                                 None).first()["score"] == 0.5


def test_pipeline_keeps_clean_documents(spark, documents):
    import corpus_pipeline
    folder = documents(made_up_rows())
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_near_copies(
        spark, corpus_pipeline.keep_known_languages(spark, docs, folder), folder)
    assert kept.columns == docs.columns and 50 <= kept.count() < docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_pipeline_stores_documents_in_the_order_of_the_mix(spark, documents):
    import corpus_pipeline
    folder = documents([r for r in made_up_rows() if r[1]])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    slots = {r["doc_id"]: r["slots"] for r in mixing.mixed_documents(docs).collect()}
    seen = {}
    order = []
    for r in corpus_pipeline.mix_sources(spark, docs, folder).collect():
        seen[r["doc_id"]] = seen.get(r["doc_id"], -1) + 1
        order.append(sorted(slots[r["doc_id"]])[seen[r["doc_id"]]])
    assert order == sorted(order) and len(order) == sum(len(s or []) for s in slots.values())


def test_pipeline_keeps_texts_when_no_language_is_labelled(spark, documents):
    import corpus_pipeline
    folder = documents([(i, text, None, source) for i, text, _, source in made_up_rows()])
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_known_languages(spark, docs, folder)
    expected = [i for i, text, *_ in made_up_rows() if any(map(str.isalpha, text or ""))]
    assert sorted(r["doc_id"] for r in kept.collect()) == expected and kept.columns == docs.columns


def test_pipeline_leaves_other_columns_alone(spark, documents):
    import corpus_pipeline
    folder = documents(made_up_rows())
    names = ["score", "kept", "spans", "n_bytes", "lang_pred", "taken", "a b"]
    docs = spark.read.parquet(f"{folder}/documents.parquet").drop("score").selectExpr(
        "*", *[f"concat('{n}', doc_id) AS `{n}`" for n in names])
    docs.write.parquet(f"{folder}/extra.parquet")
    docs = spark.read.parquet(f"{folder}/extra.parquet")
    for _, step in corpus_pipeline.STAGES[:4]:
        docs = stage(step(spark, docs, folder), "step")
        rows = docs.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
