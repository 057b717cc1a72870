"""Divergence of sources against a plain computation over dense counts."""

import random
import re
from collections import Counter
from itertools import groupby

from threadscope.llm import source_audit


def plain(docs, min_docs, top):
    out = []
    for lang in {d[0] for d in docs}:
        mine = [(source, Counter("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in m)
                                 for m in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))) for la, source, text in docs if la == lang]
        kept = [t for t, n in Counter(t for _, c in mine for t in c).items() if n >= min_docs]
        counts = {s: {t: sum(c[t] for x, c in mine if x == s) for t in kept} for s in {s for s, _ in mine}}
        whole = {t: sum(c[t] for c in counts.values()) for t in kept}

        def p(count):
            return {t: 1 + 10**9 * (count[t] + 1) // (sum(count.values()) + len(kept)) for t in kept}

        shares, q = {s: p(c) for s, c in counts.items()}, p(whole)
        for s, a in shares.items():
            pairs = [(o, sum((a[t] - b[t]) ** 2 // b[t] for t in kept)) for o, b in shares.items() if o != s]
            terms = [(t, (a[t] - q[t]) ** 2 // q[t]) for t in kept if counts[s][t] and a[t] > q[t]]
            for part, found in (("pair", pairs), ("term", terms)):
                ordered = sorted(found, key=lambda x: (-x[1], x[0].encode()))
                out += [(lang, s, part, item, value, i + 1) for i, (item, value) in enumerate(ordered) if part == "pair" or i < top]
    return sorted(out)


def made_up(seed=5):
    rnd = random.Random(seed)
    words = ["".join(rnd.choices("abCÉß中x", k=rnd.randint(1, 3))) for _ in range(60)]
    docs = [(rnd.choice("pq"), rnd.choice("rstu"), rnd.choice([" ", "-", "\n", "\x85 ", "7"]).join(rnd.choices(words, k=rnd.randint(0, 30))))
            for _ in range(90)]
    return docs + [("p", "silent", "12 -- 7"), ("alone", "x", "one two"), ("", "", ""), ("two", "a", "!"), ("two", "b", "")]


def test_equals_dense_computation(spark):
    docs = made_up()
    table = spark.createDataFrame([(la or None, s or None, t or None, 1, "n") for la, s, t in docs],
                                  "lang string, source string, text string, n int, term string").repartition(4)
    expected = plain(docs, 3, 9)
    assert sorted(map(tuple, source_audit.source_divergence(table, 3, 9).collect())) == expected
    assert {len(list(g)) for _, g in groupby(expected, lambda r: r[:3])} >= {1, 4, 9}


def test_small_blocks_and_flushes_change_nothing(spark, monkeypatch):
    docs = made_up(6)
    table = spark.createDataFrame(docs, "lang string, source string, text string")
    monkeypatch.setattr(source_audit, "CELLS", 10)
    monkeypatch.setattr(source_audit, "PAIRS", 10)
    assert sorted(map(tuple, source_audit.source_divergence(table).collect())) == plain(docs, 3, 200)


def test_repeated_rows_long_texts_and_empty_table(spark):
    docs = [("a", "s", "one two")] * 4 + [("a", "t", "TWO " * 200_000), ("a", "t", "x" * 500_000)]
    table = spark.createDataFrame(docs, "lang string, source string, text string")
    assert sorted(map(tuple, source_audit.source_divergence(table).collect())) == plain(docs, 3, 200)
    assert source_audit.source_divergence(table.where("false")).count() == 0
