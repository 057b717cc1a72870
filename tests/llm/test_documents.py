"""Operators on documents against plain readings of what they promise."""

import os
import tracemalloc

import numpy as np

import corpus_pipeline
from threadscope.llm import line_dedup, packing, repeated_passages, similar_documents


def test_packing_round_trip(documents, odd_documents, no_documents, texts):
    from tokenizers import Tokenizer

    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    pieces = packing.pack(documents, longest=64).toPandas().sort_values(["doc_id", "start"])
    assert pieces.sequence_id.is_unique and (pieces.offset == 0).all()
    assert all(n & (n - 1) == 0 and n <= 64 for n in pieces.length)
    for key, of in pieces.groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in of.ids])
        assert ids.tolist() == [*encoder.encode(texts[key] or "", add_special_tokens=False).ids, 2]
        assert list(of.start) == [0, *np.cumsum(of.length)[:-1]]
    assert pieces.doc_id.nunique() == len(texts)
    assert packing.pack(odd_documents).where("start = 0").count() == 5
    assert packing.pack(no_documents).count() == 0


def test_words_are_encoded_as_in_their_text():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = ["It's 'S x² Ⅷ a\u0301b ΑΣ ΑΣ. don't,stop...now!!", "tab\tand\x0bmore\u00a0space\x1cend", "<|endoftext|> a<|endoftext|>b", "", "İx ÀÉ 中文字 ١٢"]
    whole = Tokenizer.from_file(path)
    assert [np.frombuffer(x, "<u4").tolist() for x in packing.WordEncoder(path).encode(odd)] == [
        whole.encode(t, add_special_tokens=False).ids for t in odd]


def test_repeated_passages_equal_brute_force(documents, odd_documents, no_documents, texts):
    depth = 120
    data = [(t or "").encode() for t in texts]
    places = {}
    for i, d in enumerate(data):
        for at in range(len(d) - depth + 1):
            places.setdefault(d[at:at + depth], []).append((i, at))
    gone = [np.zeros(len(d), bool) for d in data]
    for found in places.values():
        if len(found) > 1:
            for i, at in found:
                gone[i][at:at + depth] = True
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(documents, depth).collect()}
    assert sum(g.sum() for g in gone) > 1000
    for i, d in enumerate(data):
        assert bytes(got[i].kept) == bytes(b for b, g in zip(d, gone[i]) if not g)
        assert (got[i].n_bytes, got[i].n_removed) == (len(d), gone[i].sum())
        assert got[i].n_spans == (np.diff(np.concatenate([[0], gone[i]])) == 1).sum()
    assert repeated_passages.remove_repeated_passages(odd_documents, 5).count() == 5
    assert repeated_passages.remove_repeated_passages(no_documents).count() == 0


def test_similar_documents_equal_brute_force(documents, odd_documents, no_documents, texts):
    sets = []
    for t in texts:
        words = (t or "").lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents.similar_documents(documents).collect()}
    assert got == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert sum(g != i for i, g in enumerate(group)) >= 9
    assert similar_documents.similar_documents(odd_documents).count() == 5
    assert similar_documents.similar_documents(no_documents).count() == 0


def test_overlap_search_equals_set_similarity():
    rng = np.random.default_rng(1)
    query = np.unique(rng.integers(0, 60, 40)).astype(np.uint64)
    sets = [np.unique(np.concatenate([rng.choice(query, n), rng.integers(0, 90, 6).astype(np.uint64)])) for n in range(10, 200, 5)]
    alike = [len(np.intersect1d(query, s)) * 100 >= 80 * len(np.union1d(query, s)) for s in sets]
    assert similar_documents.t_occurrence(query, sets, 80).tolist() == alike and 0 < sum(alike) < len(sets)


def test_shingles_take_no_memory_for_words_seen_before():
    shingles = similar_documents.Shingles(5)
    shingles.of("some words to begin with")
    tracemalloc.start()
    try:
        for i in range(0, 200_000, 1000):
            assert len(shingles.of(" ".join(f"word{n}" for n in range(i, i + 1000)))) == 996
        assert tracemalloc.get_traced_memory()[0] < 1_000_000
    finally:
        tracemalloc.stop()


def test_similar_sets_share_a_part_and_sets_with_common_phrases_do_not():
    rng = np.random.default_rng(5)
    common = rng.integers(0, 4, 1 << similar_documents.CELL_BITS).astype(np.uint8)
    draw = lambda n: np.unique(rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2))
    found = 0
    for percent in (40, 70, 80, 95):
        for size in [*range(1, 60), *range(60, 900, 40)] * 4:
            a = draw(size)
            b = np.unique(np.concatenate([a[rng.random(size) < rng.uniform(0.7, 1)], draw(int(rng.integers(0, size // 5 + 1)))]))
            shared = len(np.intersect1d(a, b))
            if 0 < 100 * len(np.union1d(a, b)) * percent <= 10000 * shared:
                found += 1
                assert len(np.intersect1d(*[similar_documents.telling_parts(s, common, percent) for s in (a, b)]))
                apart = np.bitwise_count(similar_documents.sketch(a).view(np.uint64) ^ similar_documents.sketch(b).view(np.uint64)).sum()
                assert apart <= len(a) + len(b) - 2 * shared
    assert found > 300
    phrases, flat = draw(100), np.zeros(1 << similar_documents.CELL_BITS, np.uint8)
    texts = [similar_documents.telling_parts(np.union1d(phrases, draw(4000)), flat, 80) for _ in range(20)]
    assert sum(len(np.intersect1d(a, b)) for i, a in enumerate(texts) for b in texts[:i]) < 190


def test_only_near_pairs_of_a_long_list_become_rows(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "BLOCK", 16)
    rng = np.random.default_rng(8)
    base = rng.integers(0, 1 << 63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) < 0.88], rng.integers(0, 1 << 63, 30).astype(np.uint64)])) for _ in range(90)]
    sets[40:44] = [np.append(sets[i], np.uint64(1 << 63)) for i in range(4)]
    described = spark.createDataFrame([(i, len(s), similar_documents.sketch(s).tolist()) for i, s in enumerate(sets)], "doc_id long, n long, sketch array<long>")
    grouped = spark.createDataFrame([(part, i, 3 if i in (3, 43) else i) for part in (1, 2) for i in range(90)], "part long, id long, component long")
    pairs = [(r.a, r.b) for r in similar_documents.near_pairs(grouped, described, 80).collect()]
    alike = {(a, b) for b in range(90) for a in range(b) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))}
    assert {(0, 40), (1, 41), (2, 42), (3, 43)} <= alike and alike - {(3, 43)} <= {(min(p), max(p)) for p in pairs}
    assert len(pairs) == len(set(pairs)) < 400 and (3, 43) not in pairs


def test_later_runs_of_lines_go(spark, odd_documents, no_documents):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nq\nb"), (4, "a\nb\nc\nd"), (5, None), (6, "z\nz\nz\nz"), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.text, r.n_lines, r.n_deleted) for r in line_dedup.dedup_lines(docs).collect()}
    assert got == {1: ("a\nb\nc\nd", 4, 0), 2: ("x\ny", 6, 4), 3: ("a\nq\nb", 3, 0), 4: ("", 4, 4), 5: (None, 0, 0),
                   6: ("z", 4, 3), 7: ("", 1, 0)}
    assert line_dedup.dedup_lines(odd_documents).count() == 5
    assert line_dedup.dedup_lines(no_documents).count() == 0


def test_later_copies_of_a_long_line_go(spark):
    long, other = (" ".join(f"{w}{i}" for i in range(50)) for w in "ab")
    rows = [(1, f"start\n{long}\nend"), (2, f"x\n{long}\ny\n{other}"), (3, long), (4, other), (5, long.rsplit(" ", 1)[0]), (6, long.rsplit(" ", 1)[0])]
    got = {r.doc_id: (r.text, r.n_deleted) for r in line_dedup.dedup_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: (f"x\ny\n{other}", 1), 3: ("", 1), 4: ("", 1), 5: (rows[4][1], 0), 6: (rows[5][1], 0)}


def test_one_row_of_each_group_stays(spark, scratch_dir):
    a, b, c, d = (" ".join(f"{w}{i}" for i in range(40)) for w in "abcd")
    rows = [(1, a), (1, a), (2, a), (2, b), (None, b), (None, c), (None, c), (3, d), (3, a + " end"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.one_of_each_group(spark, docs, "").collect()
    assert sorted(map(tuple, left), key=str) == sorted([(1, a), (2, b), (None, c), (3, d), (4, None)], key=str)
    spark.createDataFrame([(1, c), (2, d)], "item_id long, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    clean = corpus_pipeline.without_benchmark_items(spark, docs, scratch_dir).collect()
    assert sorted(map(tuple, clean), key=str) == sorted([r for r in rows if r[1] not in (c, d)], key=str)
