"""The corpus jobs over tables with nulls, repeated and empty rows; secrets and texts are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lodgeflow.llm import bit_sliced, credentials, neighbour_graph, personal_data, simhash, toxicity, url_reputation

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string"


def test_credentials_are_judged_by_owners(spark):
    shared, own = 'token = "abcdef0123456789"', "password: hunter2hunter2"
    rows = [(n, shared, "en", f"s{n}", 1, "x") for n in range(4)] + [(9, "é " + own, None, None, None, None), (10, None, "en", "s1", 0, "")]
    found = credentials.scan_documents(spark.createDataFrame(rows, DOCS), F.col("source"), F.col("source")).collect()
    live = {row["doc_id"]: row["live"] for row in found}
    assert live == {0: [], 1: [], 2: [], 3: [], 9: ["hunter2hunter2"], 10: []}
    assert next((s["start"], s["end"]) for row in found if row["doc_id"] == 9 for s in row["base"]) == (2, 2 + len(own))


def test_similar_documents_with_odd_rows(spark):
    long = " ".join(f"w{n}" for n in range(400))
    rows = [(5, None), (3, " \n"), (7, long), (8, long + " end"), (9, "one two"), (2, "ONE two")]
    docs = spark.createDataFrame([(*row, "en", "s", 1, "clash") for row in rows], DOCS)
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicate_groups(docs, 4).collect()}
    assert groups == {5: 3, 3: 3, 7: 7, 8: 7, 9: 2, 2: 2}
    assert simhash.near_duplicate_groups(docs.limit(0), 4).count() == 0


VECTORS = [
    (1, [1.0, 0.0], 1), (2, [1.0, 0.0], 1), (3, [1.0, 0.1], 1), (4, [1.0, 0.0], 2), (5, None, 1), (6, [0.0, 0.0], 1),
    (7, [float("nan"), 1.0], 1), (8, [1.0, 0.0], None), (9, [None, 1.0], 1),
]


@pytest.mark.parametrize("shard_rows", [1, 100])
def test_similar_vectors_with_odd_rows(spark, shard_rows):
    vectors = spark.createDataFrame(VECTORS, "vec_id long, embedding array<float>, label int")
    found = neighbour_graph.near_duplicate_vectors(vectors, 0.93, shard_rows=shard_rows).collect()
    want = {n: (0, n) for n in range(4, 10)} | {1: (2, 1), 2: (2, 1), 3: (2, 1)}
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found} == want


def test_top_k_with_odd_rows(spark):
    vectors = spark.createDataFrame(VECTORS, "vec_id long, embedding array<float>, label int")
    found = bit_sliced.top_k(vectors, vectors.where("vec_id = 1"), 3).orderBy("rank").collect()
    assert [(row["vec_id"], row["score"]) for row in found] == [(2, 65536), (3, 65536), (4, 65536)]


def test_urls(spark):
    rows = [(1, "HTTP://WWW.Example.com/en/x?y"), (2, None), (3, "no scheme"), (4, "http://bad.org#f")]
    outcomes = spark.createDataFrame([("bad.org", 1)] * 90, "host string, bad int")
    rules = {"com/": "allow", "example.com/en/": "block"}
    found = url_reputation.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), outcomes, rules)
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in found.collect()} == {
        1: ("www.example.com", "/en/x", "example.com/en/", "block"),
        2: ("", "", None, "allow"),
        3: ("", "", None, "allow"),
        4: ("bad.org", "", None, "block"),
    }


def test_hosts_without_labelled_pages_have_their_domains_reputation(spark):
    rows = [("new.bad.org",), ("new.good.org",), ("other.net",), ("",)]
    outcomes = [("a.bad.org", 1)] * 60 + [("b.bad.org", 1)] * 60 + [("a.good.org", 0)] * 200
    pages = spark.createDataFrame([(f"http://{host}/",) for (host,) in rows], "url string")
    found = url_reputation.judge_urls(pages, spark.createDataFrame(outcomes, "host string, bad int"), {}).collect()
    assert {r["host"]: r["verdict"] for r in found} == {"new.bad.org": "block", "new.good.org": "allow", "other.net": "allow", "": "allow"}
    assert {r["host"] for r in found if r["bad_share"] is None} == {""}


def test_prior_strength_follows_the_spread(spark):
    def strength(*bad):
        return url_reputation.prior_strength(spark.createDataFrame([(n, 100) for n in bad], "bad long, pages long"))

    assert strength(50, 50, 50) > 500 > 50 > strength(20, 50, 80) > strength(0, 100, 50)
    assert strength(0) == strength() == url_reputation.PRIOR_PAGES


def test_sites_under_a_shared_suffix_are_apart(spark):
    outcomes = spark.createDataFrame([("a.bad.co.uk", 1)] * 200 + [("a.good.co.uk", 0)] * 50, "host string, bad int")
    pages = spark.createDataFrame([("http://b.bad.co.uk/",), ("http://b.good.co.uk/",)], "url string")
    found = url_reputation.judge_urls(pages, outcomes, {}, suffixes=["co.uk"]).collect()
    assert {r["host"]: r["verdict"] for r in found} == {"b.bad.co.uk": "block", "b.good.co.uk": "allow"}


def test_credentials_of_repeated_and_missing_ids(spark):
    rows = [(1, "token = abcdefgh12345678"), (1, "token = abcdefgh12345678"), (1, "plain"), (None, "secret: zyxwvuts987")]
    docs = spark.createDataFrame([(n, text, "en", "s", 1, "x") for n, text in rows], DOCS)
    found = credentials.scan_documents(docs, F.col("source"), F.col("source")).collect()
    want = [(None, ["zyxwvuts987"]), (1, []), (1, ["abcdefgh12345678"]), (1, ["abcdefgh12345678"])]
    assert sorted(((r["doc_id"], r["live"]) for r in found), key=str) == sorted(want, key=str)


def test_personal_data_beyond_the_exact_patterns(spark):
    cards = ("4111 1111 1111 1111", "5500005555555559")
    rows = [(n, f"write to +1 ({n:03}) 555-{7 * n + 1000} or {cards[n % 2]}, build a{n + 1000000}b of 2024-01-{n % 28 + 1:02}") for n in range(300)]
    more = ["ring (017) 555-7713 today", "paid by 4111111111111111 5500005555555559 twice", "build c7654321d of 2023-11-05", None]
    docs = spark.createDataFrame([*rows, *((None, text) for text in more)], "doc_id long, text string")
    found = personal_data.scan_documents(docs).where("doc_id IS NULL").collect()
    assert sorted([(s["kind"], s["start"], s["end"]) for s in row["added"]] for row in found) == [
        [], [], [("card", 8, 24), ("card", 25, 41)], [("phone", 5, 19)]
    ]


def test_thresholds_come_from_all_examples_not_trained_on(spark, monkeypatch):
    held_out = []
    monkeypatch.setattr(personal_data, "MAX_TRAINING_ROWS", 200)
    monkeypatch.setattr(personal_data, "calibrated_thresholds", lambda rows: held_out.append(rows.count()) or {})
    docs = spark.createDataFrame([(n, f"a@b{n}.example, build a{n + 1000000}b") for n in range(1000)], "doc_id long, text string")
    personal_data.scan_documents(docs)
    assert 1700 < held_out[0] < 2000


def test_copies_are_sampled_like_other_texts(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 2 = 0, NULL, 'same') AS text")
    counts = {r["text"]: r["count"] for r in toxicity.even_sample(docs, 1000).groupBy("text").count().collect()}
    assert all(400 < counts[text] < 600 for text in (None, "same"))


def test_nothing_is_toxic_without_labels(spark):
    docs = spark.createDataFrame([(1, "any words", 1)], "doc_id long, text string, toxic int")
    model = toxicity.train(docs.limit(0))
    assert toxicity.score_documents(docs, model).where("toxicity < 0.5").count() == 1


def test_pipeline_stages_with_odd_rows(spark):
    long = " ".join(f"w{n}" for n in range(400))
    rows = [(1, long), (2, long + " end"), (2, "password: hunter2hunter2"), (3, long), (None, "secret: zyxwvuts987"), (4, None), (4, None)]
    docs = spark.createDataFrame([(n, text, "en", "s", 1) for n, text in rows], "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.keep_one_of_similar(spark, docs, "")
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "2", "4", "4", "None"]
    masked = corpus_pipeline.mask_secrets(spark, docs, "")
    assert masked.columns == docs.columns and masked.count() == len(rows)
    assert {r["text"] for r in masked.where("doc_id is null or doc_id = 2").collect()} == {
        long + " end", "password: [SECRET]", "secret: [SECRET]"
    }


def test_rows_are_masked_by_their_own_secrets(spark):
    rows = [(None, "secret: zyxwvuts987", 19), (None, "the word zyxwvuts987", 20), (None, None, None)]
    docs = spark.createDataFrame([(n, text, "en", "s", size) for n, text, size in rows], "doc_id long, text string, lang string, source string, n_chars long")
    masked = corpus_pipeline.mask_secrets(spark, docs, "").collect()
    assert {(r["text"], r["n_chars"]) for r in masked} == {("secret: [SECRET]", 16), ("the word zyxwvuts987", 20), (None, None)}
