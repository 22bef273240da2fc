"""Language ID, toxicity, outliers and URL rules on small invented corpora."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyline.llm import language_id, text_outliers, toxicity, url_rules


def _text(rng, syllables, words=60):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(words))


ODD = [(1000, None, None, None, None), (1001, "", None, None, None), (1002, "123 !?", "aa", None, 1), (None, "the the", None, "s", 0)]
SCHEMA = "doc_id bigint, text string, lang string, source string, toxic int"


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(1)
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"]}
    data = [(i, _text(rng, kinds[lang]), lang, "s", 0) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(data + ODD, SCHEMA)
    network = language_id.train(docs.where("doc_id % 3 <> 1"))
    found = {r["doc_id"]: r for r in language_id.with_language(docs, network).collect()}
    assert all(found[i]["lang_pred"] == lang for i, _, lang, _, _ in data if i % 3 == 1)
    assert all(found[i]["lang_pred"] == "und" for i in (1000, 1001, 1002))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    assert language_id.train(docs.limit(0)) is None
    assert {r["lang_pred"] for r in language_id.with_language(docs, None).collect()} == {"und"}


@pytest.mark.parametrize("label", [None, "und"])
def test_texts_stay_without_language_labels(spark, label):
    data = [(1, "the cat", label), (2, "\u0436", label), (3, None, label), (4, "", label), (5, "12 !?", label)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_predicted_languages_replace_wrong_and_missing_ones(spark):
    rng = random.Random(5)
    kinds = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"]}
    data = [(i, _text(rng, kinds[lang]), lang, "s") for i, lang in enumerate(["aa", "bb"] * 60)]
    data += [(200, _text(rng, kinds["bb"]), "aa", "s"), (201, _text(rng, kinds["aa"]), None, "s"), (202, "12", "aa", "s")]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, lang string, source string")
    found = corpus_pipeline.known_language(spark, docs, "")
    assert found.columns == docs.columns
    assert {r["doc_id"]: r["lang"] for r in found.collect()} == {i: "aa" if i % 2 == 0 else "bb" for i in range(120)} | {200: "bb", 201: "aa"}


def test_a_rare_language_is_learned_from_a_small_sample(spark):
    rng = random.Random(6)
    data = [(_text(rng, ["ka", "to", "mi", "ru"], 12), "aa") for _ in range(4000)] + [(_text(rng, ["sch", "ein", "ung"]), "bb") for _ in range(4)]
    docs = spark.createDataFrame(data, "text string, lang string")
    network = language_id.train(docs, max_docs=100)
    unseen = spark.createDataFrame([(_text(rng, ["sch", "ein", "ung"]),), (_text(rng, ["ka", "to", "mi", "ru"]),)], "text string")
    assert [r["lang_pred"] for r in language_id.with_language(unseen, network).collect()] == ["bb", "aa"]


def test_rare_toxic_texts_are_learned_from_a_small_sample(spark):
    rng = random.Random(7)
    # "Grumfle" is an insult made up for this test.
    data = [(i, _text(rng, ["ka", "to", "mi", "ru"], 12) + " grumfle" * (i % 400 == 0), int(i % 400 == 0)) for i in range(8000)]
    docs = spark.createDataFrame(data, "doc_id bigint, text string, toxic int")
    model = toxicity.train(docs, docs.select("doc_id", "toxic"), max_docs=200)
    found = toxicity.with_toxicity(docs, model).collect()
    assert sum(r["predicted"] for r in found if r["toxic"]) == 20
    assert sum(r["predicted"] for r in found if not r["toxic"]) == 0


def test_toxic_words_are_learned(spark):
    rng, data = random.Random(2), []
    for i in range(300):
        text = _text(rng, ["ka", "to", "mi", "ru"])
        # "Grumfle" is an insult made up for this test.
        data.append((i, text.replace(" ", " Grumfle, ", 2) if i % 4 == 0 else text, "aa", "s", int(i % 4 == 0)))
    docs = spark.createDataFrame(data + ODD, SCHEMA)
    model = toxicity.train(docs, docs.where("doc_id < 200").select("doc_id", "toxic"))
    assert len(model.features) < 200
    found = {r["doc_id"]: r for r in toxicity.with_toxicity(docs, model).collect()}
    assert all(found[i]["predicted"] == int(i % 4 == 0) for i in range(300))
    assert found[1000]["score"] == found[1001]["score"]
    untaught = toxicity.train(docs, docs.select("doc_id", "toxic").limit(0))
    assert {r["score"] for r in toxicity.with_toxicity(docs, untaught).collect()} == {0.5}


def test_statistics_by_hand():
    text = "a b c\na b c\n \n\né# x|y"
    assert text_outliers.statistics_of(text.encode()) == (8, 11, 2, 1, 6)
    assert text_outliers.statistics_of(b"") == (0, 0, 0, 0, 0)
    assert text_outliers.statistics_of("x x x x".encode())[4] == 4


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(3)
    data = [(i, _text(rng, ["ka", "to", "mi", "ru"], rng.randrange(60, 200)), "aa", f"s{i % 2}", 0) for i in range(300)]
    data += [(500, _text(rng, ["ka", "to"], 90).replace(" ", "### "), "aa", "s1", 0), (501, data[0][1], "zz", None, 0)]
    found = {r["doc_id"]: r for r in text_outliers.judge_texts(spark.createDataFrame(data + ODD, SCHEMA)).collect()}
    assert sum(found[i]["kept"] for i in range(300)) >= 298
    assert not found[500]["kept"] and not found[500]["base_failed"]
    assert found[501]["kept"] and found[501]["distance"] is not None
    assert all(found[i]["base_failed"] and not found[i]["kept"] for i in (1000, 1001, 1002, None))


def test_a_cluster_of_outliers_does_not_become_the_norm(spark, monkeypatch):
    rng = random.Random(5)
    usual = [[rng.gauss(0, 1) for _ in text_outliers.VECTOR] for _ in range(800)]
    cluster = [[rng.gauss(9, 0.05) for _ in text_outliers.VECTOR] for _ in range(200)]
    rows = spark.createDataFrame([(1, i, *map(float, v)) for i, v in enumerate(usual + cluster)],
                                 f"bin bigint, row bigint, {', '.join(f'{c} double' for c in text_outliers.VECTOR)}")

    def rejected():
        return {r["row"] for r in text_outliers.robust_distances(rows).where(F.col("distance") > text_outliers.CUTOFF).collect()}

    assert rejected() == set(range(800, 1000))
    starts = text_outliers._starting_rows
    monkeypatch.setattr(text_outliers, "_starting_rows", lambda rows: starts(rows).where("start = 0"))
    assert not rejected()


def test_small_groups_are_measured_too(spark):
    rng = random.Random(4)
    data = [(i, _text(rng, ["ka", "to", "mi", "ru"], rng.randrange(60, 200)), "aa", "s", 0) for i in range(200)]
    # A small source of a common language, and a rare language with long words; texts full of # are made up as bad ones.
    data += [(i, _text(rng, ["ka", "to", "mi", "ru"], 90), "aa", "t", 0) for i in range(300, 305)]
    data += [(i, _text(rng, ["schlacht", "streng", "zwerch"], 90), "bb", "s", 0) for i in range(400, 405)]
    data += [(i, data[at][1].replace(" ", "### "), *data[at][2:]) for i, at in ((500, 200), (501, 205))]
    found = {r["doc_id"]: r for r in text_outliers.judge_texts(spark.createDataFrame(data, SCHEMA)).collect()}
    assert all(found[i]["kept"] and found[i]["distance"] is not None for i in [*range(300, 305), *range(400, 405)])
    assert not found[500]["kept"] and not found[501]["kept"]


@pytest.mark.parametrize("url, host, path", [
    ("http://A.Example.org/x/Y?q#f", "a.example.org", "/x/Y"), ("https://b.net", "b.net", ""), ("b.net/x", "", ""),
    ("x://h?a://b/c", "h", ""), (None, "", ""), ("", "", ""), ("://h/p#q?r", "h", "/p")])
def test_url_parts(spark, url, host, path):
    df = spark.createDataFrame([(url,)], "url string")
    assert tuple(df.select(url_rules.url_host(F.col("url")), url_rules.url_path(F.col("url"))).first()) == (host, path)


def test_listed_rules_come_before_mined_ones(spark):
    labelled = [(f"h{i % 7}.{'bad' if i % 3 else 'good'}.net", f"/p/{i}", bool(i % 3)) for i in range(150)] + [("", "", None)]
    pages = [(1, "http://x.bad.net/p/1"), (2, "http://x.good.net/p/1"), (3, "http://x.org/"), (4, "http://example.org/es/1"),
             (5, "http://notexample.org/es/1"), (6, None), (7, "http://x.org"), (7, "http://x.org"), (8, "ftp://a.b.com/de/x")]
    listed = spark.createDataFrame(url_rules.LISTED, "host string, path string, verdict string")
    found = url_rules.judge_urls(spark.createDataFrame(pages, "page_id int, url string"), listed,
                                 spark.createDataFrame(labelled, "host string, path string, unwanted boolean"))
    assert sorted((r["page_id"], r["rule"], r["verdict"]) for r in found.collect() if r["rule"]) == [
        (3, "org/", "allow"), (4, "example.org/es/", "block"), (5, "org/", "allow"), (8, "com/de/", "block")]
    assert sorted((r["page_id"], r["verdict"]) for r in found.collect() if not r["rule"]) == [
        (1, "block"), (2, "allow"), (6, "allow"), (7, "allow"), (7, "allow")]


def test_a_bad_host_is_found_among_many_pages(spark):
    page = F.col("id").cast("string")
    many = spark.range(30_000).select(F.concat(F.lit("h"), page, F.lit(".net")).alias("host"),
                                      F.concat(F.lit("/p/"), page).alias("path"), F.lit(False).alias("unwanted"))
    # 20 pages of one host; 20 that only host and folder together tell apart; 19, one too few.
    few = [("bad.org", f"/{i}", True) for i in range(20)] + [("few.org", f"/{i}", True) for i in range(19)]
    few += [("mixed.org", f"/ads/{i}", True) for i in range(20)] + [("mixed.org", f"/news/{i}", False) for i in range(20)]
    few += [("fine.org", f"/ads/{i}", False) for i in range(20)]
    rules = url_rules.mine_rules(many.union(spark.createDataFrame(few, many.schema)))
    urls = [("bad.org", "/new"), ("few.org", "/new"), ("mixed.org", "/ads/new"), ("mixed.org", "/news/new"), ("fine.org", "/ads/new")]
    found = url_rules.unwanted_urls(spark.createDataFrame(urls, "host string, path string"), rules)
    assert sorted(map(tuple, found.collect())) == [("bad.org", "/new"), ("mixed.org", "/ads/new")]


def test_mined_rules_block_what_exhaustive_counting_blocks(spark):
    rng = random.Random(6)
    pages = [(f"{rng.choice('ab')}.{rng.choice('cd')}.net", f"/{rng.choice('ef')}/{rng.choice('gh')}/{rng.choice('ij')}") for _ in range(400)]
    bad = {page: rng.random() < 0.4 for page in sorted(set(pages))}
    labelled = spark.createDataFrame([(*p, bad[p] or rng.random() < 0.1) for p in pages], "host string, path string, unwanted boolean")
    tokens = labelled.select("host", "path", "unwanted", url_rules.url_tokens(F.col("host"), F.col("path")).alias("held")).collect()
    right, held = Counter(), Counter()
    for row in tokens:
        for size in range(1, len(row["held"]) + 1):
            for chosen in combinations(sorted(row["held"]), size):
                held[chosen] += 1
                right[chosen] += row["unwanted"]
    rules = [set(c) for c in held if right[c] >= 10 and right[c] >= 0.9 * held[c]]
    want = {(r["host"], r["path"]) for r in tokens if any(rule <= set(r["held"]) for rule in rules)}
    got = url_rules.unwanted_urls(labelled, url_rules.mine_rules(labelled, 10, 0.9)).collect()
    assert {tuple(r) for r in got} == want and 0 < len(want) < len(bad)


def test_deep_shared_paths_and_clashing_columns(spark):
    deep = "/".join(f"folder{i}" for i in range(40))
    labelled = [("h.net", f"/{deep}/{kind}/{i}", kind == "bad") for kind in ("bad", "good") for i in range(30)]
    pages = [(1, f"http://h.net/{deep}/bad/x", "a", "b", "c", "d"), (2, f"http://h.net/{deep}/good/x", None, None, None, None)]
    found = url_rules.judge_urls(
        spark.createDataFrame(pages, "page_id int, url string, listed string, mined string, page string, verdict string"),
        spark.createDataFrame(url_rules.LISTED, "host string, path string, verdict string"),
        spark.createDataFrame(labelled, "host string, path string, unwanted boolean"))
    assert sorted((r["page_id"], r["listed"], r["page"], r["verdict"]) for r in found.collect()) == [
        (1, "a", "c", "block"), (2, None, None, "allow")]
