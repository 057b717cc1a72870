"""Classifiers, searches and formatting for text corpora."""

import os

import numpy as np
from pyspark.sql import functions as F

from threadscope.llm import decontamination, language, neighbours, preferences, toxicity, url_filter


def test_language_of_held_out_documents(spark, odd_documents, no_documents):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    got = language.document_languages(spark, folder).join(truth, "doc_id").where("held_out").toPandas()
    assert (got.lang == got.lang_pred).mean() > 0.97 and got.score.between(0, 1).all()
    model = language.fit_language_model(no_documents.withColumn("lang", F.lit("en")))
    assert odd_documents.select(language.identify(model)["lang"]).distinct().count() == 1
    assert model.predict([None, "", "12 %"])[0] == ["und"] * 3


def test_languages_of_odd_texts(spark, no_documents):
    """Made-up languages: a model that knows some must still reject texts without a letter."""
    rng = np.random.default_rng(3)
    write = lambda letters, n: " ".join("".join(rng.choice(list(letters), 5)) for _ in range(n))
    rows = [(i, write("abcde", 40), "aa", 1.0) for i in range(40)] + [(100 + i, write("vwxyz", 40), "zz", 2.0) for i in range(40)]
    rows += [(300, None, "aa", 0.0), (301, "", "zz", 0.0), (302, write("abcde", 9), None, 0.0), rows[0], rows[0]]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string, score double"))
    texts = {None: "und", "": "und", "½ ² Ⅷ 12 %": "und", write("abcde", 50_000): "aa", write("vwxyz", 30): "zz"}
    docs = spark.createDataFrame([(i % 2, t, 5.0) for i, t in enumerate([*texts, *texts])], "doc_id long, text string, score double")
    got = docs.select("text", "score", language.identify(model).alias("p")).collect()
    assert len(got) == 10 and all(r.p.lang == texts[r.text] and r.score == 5.0 for r in got)
    assert all(r.p.rejected == (r.p.lang == "und") and 0 <= r.p.score <= 1 for r in got)
    assert model.predict(["abcde"] * 2)[0] == model.predict(["abcde"])[0] * 2
    assert no_documents.select(language.identify(model)).count() == 0


def test_gradients_of_the_network():
    net = toxicity.Network(size=3, hidden=2)
    rng = np.random.default_rng(2)
    net.p = {k: rng.normal(0, 0.5, v.shape) for k, v in net.p.items()}
    words, numbers = toxicity.word_inputs(["ab", "cdé", "e"]), np.array([[0, 1, 2, 0], [2, 2, 0, 0]])
    mask, labels = np.array([[1, 1, 1, 1], [1, 1, 0, 0]], bool), np.array([1, 0])

    def loss():
        p = 1 / (1 + np.exp(-net.forward(net.project(net.embed(words))[numbers], mask)[0]))
        return -np.mean(labels * np.log(p) + (1 - labels) * np.log(1 - p))

    for name, grad in net.gradients(words, numbers, mask, labels).items():
        at = np.unravel_index(np.abs(grad).argmax(), grad.shape)
        before, values = net.p[name][at], []
        for step in (1e-2, -1e-2):
            net.p[name][at] = before + step
            values.append(loss())
        net.p[name][at] = before
        assert np.isclose((values[0] - values[1]) / 2e-2, grad[at], rtol=0.02, atol=1e-4), name


def test_toxicity_of_held_out_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    got = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").toPandas()
    toxic, clean = got.score[got.toxic == 1].to_numpy(), got.score[got.toxic == 0].to_numpy()
    assert (toxic[:, None] > clean).mean() > 0.9 and (clean < 0.5).mean() > 0.97


def test_toxicity_of_odd_texts(spark, no_documents):
    """Made-up texts, in which the word grumblefrotz stands for a toxic one."""
    rng = np.random.default_rng(8)
    words = ["".join(w) for w in rng.choice(list("abcdefghij"), (300, 5))]

    def write(n, toxic=False):
        text = list(rng.choice(words, n))
        if toxic:
            text[n // 3] = "grumblefrotz"
        return " ".join(text)

    rows = [(i, write(3000 if i % 20 == 0 else 60, i % 2 == 1), i % 2, 0.5) for i in range(300)]
    rows += [(400, None, 1, 0.5), (401, "", 0, 0.5), (402, write(9), None, 0.5), rows[1], rows[1]]
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double"))
    texts = [(None, 0), ("", 0), (" ?! ", 0), *[(write(n), 0) for n in (5, 60, 60, 20_000)], *[(write(n, True), 1) for n in (60, 60, 20_000)]]
    docs = spark.createDataFrame([(1, t, y) for t, y in texts + texts], "doc_id long, text string, score int")
    got = docs.select("score", toxicity.toxicity(model).alias("p")).collect()
    assert len(got) == 20 and all((r.p >= 0.5) == r.score and 0 <= r.p <= 1 for r in got)
    assert no_documents.select(toxicity.toxicity(model)).count() == 0


def test_trees_judge_urls_without_a_rule(spark):
    """Made-up URLs: those to block are long and full of digits, the others short words."""
    rng = np.random.default_rng(9)
    word = lambda letters, n: "".join(rng.choice(list(letters), n))

    def url(block):
        host = f"{word('abcdefgh', 6)}.{rng.choice(['org', 'com'])}"
        return f"http://{host}/{word('0123456789', 12)}/{word('ab0123456789', 20)}?a=1&b=2" if block else f"http://{host}/{word('klmnop', 5)}"

    rows = [(i, url(i % 2), i % 2) for i in range(800)]
    urls = spark.createDataFrame(rows, "page_id long, url string, label int")
    parts = urls.select("url", url_filter.host_of(F.col("url")).alias("host"), url_filter.path_of(F.col("url")).alias("path"), "label")
    model = url_filter.fit_url_model(parts)
    assert model.trees is not None
    new = [(i, url(i % 2), 7.0) for i in range(200)]
    odd = [(900, None, 7.0), (901, "", 7.0), (902, "http://a.org/" + "1" * 100_000, 7.0), new[0], new[0]]
    pages = spark.createDataFrame(new + odd, "page_id long, url string, score double")
    got = url_filter.judge_urls(pages, {"net/": "block"}, model).collect()
    assert len(got) == 205 and all(r.rule is None and r.verdict in ("allow", "block") for r in got)
    assert np.mean([(r.verdict == "block") == (r.page_id % 2 == 1) for r in got if r.page_id < 200]) > 0.95
    assert url_filter.judge_urls(pages.limit(0), {"net/": "block"}, model).count() == 0


def test_rules_and_parts_of_urls(spark):
    rules = {"net/": "block", "example.net/en/": "allow"}
    cases = {"http://A.Example.NET/en/1?q=/x": ("a.example.net", "/en/1", "example.net/en/"), "x://b.net/": ("b.net", "/", "net/"),
             "x://b.net": ("b.net", "", None), "x://notexample.org?u=://c.net/": ("notexample.org", "", None), "no url": ("", "", None),
             "x://fakenet/#a": ("fakenet", "/", None), None: ("", "", None)}
    urls = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    labelled = urls.select("url", F.lit("h").alias("host"), F.lit("/").alias("path"), F.lit(0).alias("label"))
    got = url_filter.judge_urls(urls, rules, url_filter.fit_url_model(labelled)).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule) for r in got] == list(cases.values())
    assert [r.verdict for r in got[:3]] == ["allow", "block", "allow"]


def test_neighbours_reach_the_recall(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(1500, 12))
    points[700:900] = points[3]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    rows += [(2000, None), (2100, [0.0] * 12), (2200, [float("nan")] * 12), (2300, [1.0]), (100, rows[100][1])]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 100 == 0).toPandas()
    assert sorted(got.query_id.unique()) == list(range(0, 1500, 100))
    hits = []
    for query, found in got.sort_values("rank").groupby("query_id"):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        hits.append(np.isin(np.lexsort((np.arange(1500), far))[:10], found.vec_id).mean())
        assert np.allclose(found.score, far[found.vec_id], rtol=1e-12) and list(found["rank"]) == list(range(1, 11))
    assert np.mean(hits) >= 0.9
    assert list(got[got.query_id == 800].sort_values("rank").vec_id) == [3, *range(700, 709)]


def test_isolated_vectors_have_neighbours_too(spark):
    points = np.random.default_rng(7).normal(size=(1200, 8))
    points[::300] *= 1000
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    got = neighbours.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 300 == 0).toPandas()
    for query in range(0, 1200, 300):
        far = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        far[query] = np.inf
        assert list(got[got.query_id == query].sort_values("rank").vec_id) == list(np.argsort(far)[:10])


def test_leaks_with_other_numbers_and_names(spark, odd_documents, no_documents):
    item = "A train leaves the old town for Lyon at 40 km and then Lyon is left after 40 minutes of waiting there"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id long, text string")
    other = item.replace("40", "75").replace("Lyon", "Basel")
    docs = spark.createDataFrame([(1, f"Before it. {item}. After"), (2, f"We read: {other}"), (3, other.replace("75 km", "12 km")),
                                  (4, "A train leaves the old town but nothing else here is the same as in the question at all"), (5, None)],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.exact) for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert got == {(1, 1, True), (2, 1, False)}
    assert decontamination.find_leaks(odd_documents, benchmark).count() == 0
    assert decontamination.find_leaks(docs, benchmark.where("item_id > 1")).count() == 0


def test_leaks_of_items_full_of_numbers(spark):
    items = ["Solve 3 x + 5 = 20 and 2 y - 4 = 10 for x and y .", "Convert 5 km 300 m and 20 cm to metres, then add 12 m 40 cm.",
             "3 + 5 * 7 - 2 / 4 + 18 * 6 - 11 = ?", "What is 12 + 30 ?"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = [(10 * i + n, "so " * n + f"it says: {item} and no more") for i, item in enumerate(items) for n in range(4)]
    docs += [(100, f"it says: {items[0].replace('20', '35').replace('4', '9')} and no more"), (101, "1 + 2 * 3 - 4 / 5 + 6 * 7 - 8 = 9 " * 5)]
    found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.exact) for r in found} == {(10 * i + n, i, True) for i in range(4) for n in range(4)} | {(100, 0, False)}
    assert {(r.start, r.words) for r in found if r.doc_id == 13} == {(5, 16)}


def test_leaks_with_equal_or_longer_replacements(spark):
    item = "Every week the shop sends 3 baskets of fruit over 40 km to Lyon where the cook needs 5 baskets for the guests"
    changed = [item.replace("3 b", "4 b").replace("5 b", "4 b"), item.replace("Lyon", "New York"), item.replace("40 km", "40km"),
               item.replace("3 b", "4 b").replace("Lyon", "San Juan Capistrano").replace("40 km", "12miles")]
    docs = spark.createDataFrame([(i, f"We read: {t}.") for i, t in enumerate(changed)], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.start, r.agreement, r.exact) for r in found} == {(i, 2, 1.0, i == 2) for i in range(4)}


def test_preferences_share_one_prompt(spark):
    # made-up chat turns
    turns = lambda *t: [("user" if i % 2 == 0 else "assistant", x) for i, x in enumerate(t)]
    rows = [(1, turns("hi", "hello", "why", "so"), turns("hi", "hello", "why", "no idea")), (2, turns("a", "b"), turns("a", "b")),
            (3, None, turns("a", "b")), (4, turns("a"), turns("a", "b"))]
    got = {r.pair_id: r for r in preferences.format_pairs(
        spark.createDataFrame(rows, f"pair_id long, chosen {preferences.TURNS}, rejected {preferences.TURNS}")).collect()}
    assert got[1].prompt == "<|user|>\nhi\n<|assistant|>\nhello\n<|user|>\nwhy\n" and got[1].chosen == "<|assistant|>\nso\n"
    assert len(got[1].chosen_ids) == len(got[1].chosen_mask) and 0 < sum(got[1].chosen_mask) < len(got[1].chosen_mask)
    assert (got[2].shared_turns, got[2].chosen, got[2].rejected) == (2, "", "")
    assert (got[3].shared_turns, got[3].chosen, got[4].shared_turns, got[4].chosen) == (0, "", 1, "")


def test_preferences_are_encoded_in_small_steps(spark):
    from tokenizers import Tokenizer

    assert list(preferences._runs(["a" * 300_000, "b" * 300_000, "c", "d" * 900_000, ""])) == [
        ["a" * 300_000], ["b" * 300_000, "c"], ["d" * 900_000], [""]]
    encoder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up turns.
    rows = [(i, [("user", f"question {i}"), ("assistant", "yes " * i)], [("user", f"question {i}")] if i % 3 else None)
            for i in range(2 * preferences.ROWS_AT_ONCE + 5)]
    pairs = spark.createDataFrame(rows, f"pair_id long, chosen {preferences.TURNS}, rejected {preferences.TURNS}").coalesce(1)
    got = {r.pair_id: r for r in preferences.format_pairs(pairs).collect()}
    assert len(got) == len(rows)
    for i, r in got.items():
        head, answer = (encoder.encode(t, add_special_tokens=False).ids for t in ("<|assistant|>\n", "yes " * i + "\n"))
        assert r.chosen_ids[-len(head + answer):] == head + answer
        assert r.chosen_mask == [0] * (len(r.chosen_ids) - len(answer)) + [1] * len(answer)
        assert (r.shared_turns, r.rejected_ids, r.rejected_mask) == (int(i % 3 > 0), [], [])
