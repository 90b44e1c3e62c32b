"""Corpus operators against plain Python statements of what they compute.

All texts are made up for the tests.
"""

import base64
import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugeworks.llm import chat, families, mixing, near_duplicates, nearest, packing, passages, pii, quality, warc
from gaugeworks.llm.graph import components
from gaugeworks.llm.languages import UNKNOWN, fit_languages, identify_language
from gaugeworks.llm.words import window_hashes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies, repeats and odd rows."""
    rng = random.Random(5)
    some = [f"w{i}" for i in range(400)] + ["É", "ß"]
    rows = [" ".join(rng.choices(some, k=rng.choice([1, 4, 30, 120]))) for _ in range(60)]
    for t in rows[:20]:
        words = t.split()
        words[len(words) // 2] = "changed"
        rows += [t, " ".join(words), t.upper()]
    rows += [None, "", " \n\t", "a " * 200, "x\n" * 40, "  odd space \x0b tab"]
    return [(i, t, "ab"[i % 2] if i % 7 else None, f"s{i % 3}" if i % 5 else None) for i, t in enumerate(rows)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id long, text string, lang string, source string").repartition(3).cache()


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("bucket", [passages.BUCKET_BYTES, 200])
def test_repeated_passages(docs, texts, monkeypatch, bucket):
    monkeypatch.setattr(passages, "BUCKET_BYTES", bucket)
    first, window = {}, 6
    for d, t, *_ in texts:
        w = WORD.findall(t or "")
        for i in range(len(w) - window + 1):
            first.setdefault(tuple(w[i:i + window]), (d, i))
    got = {r.doc_id: r.kept for r in passages.cut_repeated_passages(docs, window=window).collect()}
    for d, t, *_ in texts:
        w = WORD.findall(t or "")
        gone = {j for i in range(len(w) - window + 1) if first[tuple(w[i:i + window])] < (d, i) for j in range(i, i + window)}
        assert tuple(got[d]) == (" ".join(x for i, x in enumerate(w) if i not in gone), len(w), len(gone))


def test_windows_hash_alike_in_blocks(monkeypatch):
    monkeypatch.setattr(passages, "BLOCK", 4)
    hashes = np.arange(1, 8, dtype=np.uint64) * np.uint64(2**61 + 7)
    for n in (0, 2, 3, 4, 7, 23):
        codes = np.arange(n, dtype=np.uint32) % 7
        assert (passages._hashed(codes, hashes, 3) == window_hashes(hashes[codes], 3)).all()


@pytest.mark.parametrize("block", [families.BLOCK, 3])
def test_near_duplicate_groups(docs, texts, monkeypatch, block):
    monkeypatch.setattr(families, "BLOCK", block)
    sets, group = {d: shingles(t) for d, t, *_ in texts}, {d: d for d, *_ in texts}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert got == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


@pytest.mark.parametrize("part", [near_duplicates.PART, 5])
def test_near_copies_meet_in_a_bucket_of_unlike_documents(spark, monkeypatch, part):
    monkeypatch.setattr(near_duplicates, "PART", part)
    rng = np.random.default_rng(8)
    planes = rng.integers(-2**63, 2**63 - 1, (20, near_duplicates.HASHES // 32))
    rows = [(i, [7], [int(x) for x in planes[i % 20] ^ (i // 20)]) for i in range(40)]
    pairs = near_duplicates.alike_pairs(spark.createDataFrame(rows, "node long, bands array<long>, planes array<long>"))
    assert {(r.node, r.component) for r in components(pairs).collect()} == {(i, i % 20) for i in range(40)}


def test_different_texts_without_an_id_of_their_own_stay(spark):
    text = lambda i: " ".join(f"t{i}w{j}" for j in range(30))
    rows = [(None, text(1)), (None, text(2)), (None, text(2)), (5, text(3)), (5, text(4)), (6, text(4)), (7, text(4) + " end"), (8, text(5)), (8, text(5))]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, text(1)), (0, text(2)), (5, text(3)), (5, text(4)), (8, text(5))]


def test_quality_counts(docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(quality.measure_texts(docs)).collect()}
    for d, t, *_ in texts:
        w, lines = WORD.findall(t or ""), [x for x in (t or "").split("\n") if WORD.search(x)]
        grams = list(zip(w, w[1:], w[2:]))
        times = Counter(grams)
        covered = {j for i, g in enumerate(grams) if times[g] > 1 for j in range(i, i + 3)}
        m = got[d].measures
        assert (m.n_words, m.word_chars, m.n_dup_lines, m.n_repeat_words) == (len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))
        assert got[d].quality.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))


def test_symbol_junk_is_rejected_and_clean_text_kept(spark):
    rng = random.Random(1)
    text = lambda end: " ".join("".join(rng.choices("abcde", k=6)) + end for _ in range(80))
    rows = [(i, text("" if i % 10 else "###"), "en", "s") for i in range(300)]
    judged = quality.judge_quality(quality.measure_texts(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))
    assert all(r.quality.kept == bool(r.doc_id % 10) for r in judged.collect())


@pytest.mark.parametrize("size", [100, 199, 200])
def test_small_source_unlike_its_language_is_kept(spark, size):
    rng = random.Random(4)
    text = lambda marks: " ".join("".join(rng.choices("abcde", k=6)) + "#" * (i < marks) for i in range(80))
    rows = [(i, text(0), "en", "prose") for i in range(1000)] + [(i, text(rng.randint(50, 58)), "en", "code") for i in range(size)]
    judged = quality.judge_quality(quality.measure_texts(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")))
    assert judged.where("not quality.kept").count() == 0


def test_mix_reaches_targets(docs, texts):
    rows = mixing.mix_sources(docs, shards=4, blocks_per_shard=8).collect()
    assert sorted(rows) == sorted(mixing.mix_sources(docs, shards=4, blocks_per_shard=8).collect())
    taken, target, size = Counter(), {}, Counter()
    for r in rows:
        taken[r.source] += r.taken
        size[r.source] += r.size
        target[r.source] = r.target
        assert r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 1 and target[s] <= 2 * size[s] for s in target)
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))


@pytest.mark.parametrize("text, kind, span", [
    ("mail joe.d@mail.example.org now", "email", "joe.d@mail.example.org"),
    ("mail joe dot d [at] example [dot] org", "email", "joe dot d [at] example [dot] org"),
    ("mail ann at example (dot) org", "email", "ann at example (dot) org"),
    ("mail ann at mail.example dot org", "email", "ann at mail.example dot org"),
    ("mail ann at mail [.] example.co dot uk", "email", "ann at mail [.] example.co dot uk"),
    ("write to аnn@exаmple.org", "email", "аnn@exаmple.org"),
    ("call plus one five five five one two three four five six", "phone", "plus one five five five one two three four five six"),
    ("host one nine two dot one six eight dot zero dot one", "ip", "one nine two dot one six eight dot zero dot one"),
    ("host eight dot eight dot eight dot eight", "ip", "eight dot eight dot eight dot eight"),
    ("host one zero dot zero dot zero dot one", "ip", "one zero dot zero dot zero dot one"),
    ("call +49 one seven 5551234", "phone", "+49 one seven 5551234"),
    ("call plus 49 one seven 5551234", "phone", "plus 49 one seven 5551234"),
    ("pay one ４１１１ 1111 1111 1111", "card", "４１１１ 1111 1111 1111"),
    ("card 4111 1111 1111 1111.", "card", "4111 1111 1111 1111")])
def test_personal_data_spans(text, kind, span):
    _, spans = pii.all_spans(text)
    assert [(pii.KINDS[k], text[a:b]) for a, k, b in spans] == [(kind, span)]


@pytest.mark.parametrize("text", ["аnn@example.org", "joe dot smith@example.org", "joe@mail.example dot org"])
def test_partly_disguised_identifiers_are_masked_whole(text):
    plain, spans = pii.all_spans(f"to {text}, please")
    assert len(plain) == 1 and set(plain) < set(spans)
    assert pii.masked(f"to {text}, please", spans) == "to [EMAIL], please"


def test_plain_text_has_no_personal_data(docs):
    assert docs.count() == pii.mask_personal_data(docs).join(docs.select("doc_id", F.col("text").alias("old")), "doc_id").where("text <=> old").count()


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(600, 16))
    x[100:200] = x[0]  # one very common vector
    odd = [(1000, None), (1001, [0.0] * 16), (1002, [float("nan")] * 16), (1003, [1.0])]
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    got = defaultdict(list)
    for r in nearest.nearest_neighbours(df, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    hits = 0
    for q in range(0, 600, 20):
        far = np.sqrt(((x - x[q]) ** 2).sum(axis=1))
        far[q] = np.inf
        hits += len(set(got[q]) & set(np.lexsort((np.arange(600), far))[:10].tolist()))
    assert got[0] == list(range(100, 110)) and hits >= 0.9 * 300 and len(got) == 30


@pytest.mark.parametrize("size", [5, 12, 24])
def test_small_tables_fill_all_ranks(spark, size):
    x = np.random.default_rng(size).normal(size=(size, 8))
    df = spark.createDataFrame([(i, [float(v) for v in row]) for i, row in enumerate(x)], "vec_id long, embedding array<double>")
    found = Counter(r.query_id for r in nearest.nearest_neighbours(df, F.lit(True)).collect())
    assert found == {i: min(10, size - 1) for i in range(size)}


def test_archives_round_trip(spark):
    pages = [(i, f"http://example.org/{i}", "<p>" + "x" * (i % 7) * 50) for i in range(200)] + [(200, None, None), (201, "u", "")]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2))
    first = {}
    for i, _, h in pages:
        first.setdefault(h or "", i)
    want = [(i, len(h or ""), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(), None if first[h or ""] == i else first[h or ""]) for i, _, h in pages]
    for size in (500, 1 << 30):
        got = warc.read_archives(files, size).select("page_id", "payload_bytes", "payload_digest", "refers_to").collect()
        assert sorted(map(tuple, got)) == want


def test_chat_round_trip_and_parts(spark):
    rows = [(1, 0, "user", "</s>[INST] ok [/INST] <|end|>\n<\\|turn|>"), (1, 1, "assistant", "<<SYS>> a"), (1, 2, None, None)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = chat.format_turns(df, chat.text_part(df.text)).orderBy("turn").collect()
    assert [chat.read_turn(t.formatted) for t in turns] == [(r or "", t or "") for _, _, r, t in rows]
    assert [chat.unescape(turns[1].formatted[s.start:s.end]) for s in turns[1].loss] == ["<<SYS>> a"] and not turns[0].loss
    parts = spark.sql(f"select 1L conv_id, 0L turn, 'assistant' role, cast(array(struct('text','see',null,null,null,null,null), "
                      f"struct('image',null,'a.png',56,30,null,null), struct('audio',null,'b.wav',null,null,2.0,null)) as array<{chat.PART}>) content")
    turn = chat.format_turns(parts, parts.content).first()
    assert turn.formatted == "<|turn|>assistant<|text|>see<|image|><|audio|><|end|>\n"
    assert [(a.type, a.ref, a.tokens) for a in turn.attachments] == [("image", "a.png", 4), ("audio", "b.wav", 50)] and turn.expanded_tokens == 54


def test_languages(spark):
    rng = random.Random(3)
    words = {"aa": "the and of whether thing", "bb": "der und nicht schön auch"}
    rows = [(i, " ".join(rng.choices(words[k].split(), k=12)), k) for i in range(200) for k in words]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(df.where("doc_id < 150"))
    assert identify_language(df.where("doc_id >= 150"), model).where("lang != language.lang").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("123 !?",)], "text string")
    assert {r.language.lang for r in identify_language(odd, model).collect()} == {UNKNOWN}


def test_best_boundaries_is_optimal():
    from itertools import combinations
    lengths, counts = np.array([3, 5, 6, 9, 14, 20]), np.array([4, 1, 7, 2, 3, 1])
    cost = lambda ends: sum(c * min(e for e in ends if e >= n) for n, c in zip(lengths, counts))
    best = min(cost([*ends, 20]) for ends in combinations(lengths[:-1].tolist(), 2))
    assert cost(packing.best_boundaries(lengths, counts, 3)) == best


def test_batches_keep_to_budget(spark):
    df = spark.createDataFrame([(i, n) for i, n in enumerate([None, 0, 5000] + [1 + i % 97 for i in range(500)])], "doc_id long, n_tokens long")
    rows = packing.pack_by_length(df, budget=1000, buckets=4).collect()
    held = defaultdict(list)
    for r in rows:
        assert (r.batch is None) == (not r.n_tokens) and (not r.n_tokens or r.padded_length >= r.n_tokens)
        held[r.batch].append(r.padded_length)
    held.pop(None)
    assert len(rows) == 503 and all(sum(v) <= 1000 or len(v) == 1 for v in held.values())


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert passages.cut_repeated_passages(none).count() == near_duplicates.near_duplicate_groups(none).count() == mixing.mix_sources(none).count() == 0
    assert quality.judge_quality(quality.measure_texts(none)).count() == 0 and fit_languages(none) is None
    assert packing.pack_by_length(none.selectExpr("doc_id", "doc_id as n_tokens")).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest.nearest_neighbours(vectors, F.lit(True)).count() == 0
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0


@pytest.mark.parametrize("text", [
    "He arrived at some point in June", "bought at the point of sale", "She looked at the red dot on the wall", "it stood at one dot in the map",
    "5 plus 20 000 000 000 is more", "meet at noon. Dot is my cat", "im Punkt der Sache", "un punto de vista"])
def test_ordinary_prose_stays(text):
    assert pii.all_spans(text) == ([], [])


@pytest.mark.parametrize("text", ["ann at example dot com", "ann at mail dot example dot org", "eins null punkt null punkt null punkt eins"])
def test_spoken_identifiers_are_whole(text):
    assert [(a, b) for a, _, b in pii.all_spans(text)[1]] == [(0, len(text))]


def test_plain_spans_follow_the_patterns():
    """Random made-up texts, against the patterns as they are read."""
    patterns = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]

    def right(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return (kind == 0 or kind == 1 and all(int(p) <= 255 for p in found.split("."))
                or kind == 2 and 12 <= len(digits) <= 19 and pii.passes_luhn(digits) or kind == 3 and 9 <= len(digits) <= 15)

    rng = random.Random(9)
    for letters in ("a@.-1", "0123.", "41 -", "+1 ().2-") * 500:
        text = "".join(rng.choices(letters + "b ", k=60))
        want = sorted((m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if right(k, m[0]))
        assert pii.plain_spans(text) == want


def test_signs_for_numbers_are_no_letters(spark):
    model = fit_languages(spark.createDataFrame([(i, "some words", "en") for i in range(9)], "doc_id long, text string, lang string"))
    found = identify_language(spark.createDataFrame([("½ ² Ⅷ",), ("½ a",)], "text string"), model).collect()
    assert [r.language.lang for r in found] == [UNKNOWN, "en"]


def test_mix_holds_rows_without_an_id_and_repeated_ones(spark):
    rows = [(None, f"text {i} of ten", "s", 1) for i in range(10)] + [(5, "again and again", "s", 2)] * 10
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copy int")
    mixed = mixing.mixed_documents(docs)
    times = Counter(map(tuple, mixed.collect()))
    assert mixed.columns == docs.columns and max(times[r] for r in rows[:10]) <= 2 and times[rows[-1]] <= 20
    assert 28 <= sum(times.values()) <= 32  # one and a half times 20 texts


def test_columns_with_clashing_names(spark, docs):
    clash = docs.withColumns({"bounds": F.lit(1), "copy": F.lit(2), "n_tokens": F.lit(3)})
    assert quality.judge_quality(quality.measure_texts(clash)).where("bounds = 1").count() == docs.count()
    assert set(mixing.mixed_documents(clash).columns) == set(clash.columns)


def test_pipeline(spark, odd):
    import corpus_pipeline

    packed = corpus_pipeline.run(spark, odd)
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    rows = packed.collect()
    assert set(docs.columns) < set(packed.columns) and {r.doc_id for r in rows} <= {r.doc_id for r in docs.select("doc_id").collect()}
    assert max(Counter((r.doc_id, r.text) for r in rows).values()) <= 2
    assert all((r.batch is None) == (not r.n_tokens) for r in rows)
    assert not any("@example" in (r.text or "") and pii.plain_spans(r.text) for r in rows)


def test_tokens_are_counted_by_the_vocabulary(spark, tmp_path):
    merges = [b"ab", b"abab", b" a"]
    table = [*(bytes([b]) for b in range(256)), *merges]
    vocabulary = tmp_path / "small.tiktoken"
    vocabulary.write_text("\n".join(f"{base64.b64encode(token).decode()} {rank}" for rank, token in enumerate(table)))
    texts = {None: 0, "": 0, "abab": 1, "ababab": 2, "x a": 2, "ab1ab": 3, "\n \n": 3, "é": 2}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    counted = df.select("text", packing.token_counter(spark, str(vocabulary))("text").alias("n")).collect()
    assert {r.text: r.n for r in counted} == texts
