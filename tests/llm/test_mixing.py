"""The mix of sources against a plain reading of its targets."""

import pytest

from threadscope.llm.mixing import cyclic_weights, mix, repeated


def filled(sizes, weights, share, limit):
    """Targets by handing out what full sources leave, one round after another."""
    total, target = share * sum(sizes), [0.0] * len(sizes)
    open_ = [i for i, w in enumerate(weights) if w > 0]
    while open_:
        left = total - sum(t for i, t in enumerate(target) if i not in open_)
        for i in open_:
            target[i] = left * weights[i] / sum(weights[j] for j in open_)
        full = [i for i in open_ if target[i] > limit * sizes[i]]
        for i in full:
            target[i] = limit * sizes[i]
        open_ = [i for i in open_ if i not in full]
        if not full:
            break
    return target


def rows(spark, per_source):
    """One document per number, with that many words, and columns named like those of the result."""
    flat = [(source, n) for source, sizes in per_source for n in sizes]
    data = [(i, " \t".join(["wörd"] * n) if n else None, source, "x", 7.5) for i, (source, n) in enumerate(flat)]
    return spark.createDataFrame(data, "doc_id long, text string, source string, size string, target double").repartition(3)


def test_sources_get_their_targets(spark):
    per_source = [("a", [5] * 40), ("b", [900, 1, 0]), ("Z", list(range(60))), ("", [3]), (None, [20] * 50), ("é", [])]
    docs = rows(spark, per_source)
    weights = cyclic_weights(docs, [3, 1, 2])
    assert {r.source: r.weight for r in weights.collect()} == {"": 3, "Z": 1, "a": 2, "b": 3, None: 1}
    got = mix(docs, weights).collect()
    assert sorted(r.doc.doc_id for r in got) == list(range(154))
    held = {s: sizes for s, sizes in per_source if sizes}
    expected = dict(zip(["", "Z", "a", "b", None], filled([sum(held[s]) for s in ["", "Z", "a", "b", None]], [3, 1, 2, 3, 1], 1.5, 2)))
    for source, sizes in held.items():
        mine = [r for r in got if r.doc.source == source]
        assert sorted(r.size for r in mine) == sorted(sizes) and {r.source_size for r in mine} == {sum(sizes)}
        assert all(r.target == pytest.approx(expected[source]) and 0 <= r.copies <= 2 and r.doc.size == "x" for r in mine)
        assert abs(sum(r.size * r.copies for r in mine) - expected[source]) <= max(sizes) / 2
        assert len({r.copies for r in mine if r.size}) <= 2
    again = mix(docs.repartition(5), weights).collect()
    assert sorted((r.doc.doc_id, r.copies) for r in again) == sorted((r.doc.doc_id, r.copies) for r in got)


def test_repeated_rows_make_the_mix(spark):
    docs = rows(spark, [("a", [4] * 30), ("b", [4] * 10)])
    mixed = mix(docs, spark.createDataFrame([("a", 1.0), ("b", 9.0)], "source string, weight double"), share=1.5, max_epochs=3)
    counts = {r.source: r["count"] for r in repeated(mixed).groupBy("source").count().collect()}
    assert counts == {"a": 30, "b": 30} and repeated(mixed).columns == docs.columns


def test_sources_without_weight_or_words(spark):
    docs = rows(spark, [("a", [4] * 8), ("b", [3] * 5), ("c", [0, 0])])
    mixed = mix(docs, spark.createDataFrame([("a", 1.0), ("b", None), ("x", 5.0)], "source string, weight double")).collect()
    assert {(r.doc.source, r.target, r.copies) for r in mixed if r.size} == {("a", 64.0, 2), ("b", 0.0, 0)}
    assert {r.target for r in mixed if r.doc.source == "c"} == {0.0}


def test_odd_rows_and_empty_table(spark):
    same = [(None, "one two", "s")] * 6 + [(1, "one", "s"), (1, "one", "s"), (2, "w " * 100_000, None)]
    docs = spark.createDataFrame(same, "doc_id long, text string, source string")
    got = mix(docs, cyclic_weights(docs, [1])).collect()
    assert len(got) == 9 and len({r.copies for r in got if r.doc.doc_id is None}) == 1
    assert {r.size for r in got} == {1, 2, 100_000}
    assert mix(docs.where("false"), cyclic_weights(docs.where("false"), [1])).count() == 0
