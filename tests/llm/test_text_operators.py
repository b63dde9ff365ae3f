"""The text operators against brute force, held-out labels and odd rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from roadpulse.llm import (fertility, language, mixing, near_duplicates, personal_data, pseudo_likelihood, quality,
                           queries, search)
from roadpulse.llm.common import documents, tokenizer_file

# Made up for the test: nulls, empty and blank texts, repeated rows, one long text, and columns whose names clash.
ODD_ROWS = [(1, None, "en"), (2, "", None), (3, " \n\t", "en"), (4, "one two three", "en"), (4, "one two three", "en"),
            (None, "one two three", None), (5, "word " * 30_000, "fr"), (6, "12 345 !!!", "de")]


@pytest.fixture
def odd_rows(spark):
    df = spark.createDataFrame(ODD_ROWS, "doc_id long, text string, lang string")
    return df.withColumns({"source": F.lit("src0"), "score": F.lit("mine"), "kept": F.lit(7), "tokens": F.lit("t"), "id": F.lit(0)})


def test_odd_rows_and_empty_tables(spark, odd_rows):
    model = tokenizer_file("piece_bpe_32k.model")
    path = {"lang": F.col("lang"), "source": F.col("source")}
    jobs = [lambda d: language.identify(d, language.learn_profiles(d)), lambda d: fertility.judge(d, model),
            lambda d: near_duplicates.near_duplicates(d), lambda d: personal_data.redact(d, personal_data.learn(d)),
            lambda d: pseudo_likelihood.score(d, pseudo_likelihood.learn(d)),
            lambda d: quality.grade_documents(d, quality.learn(d, d.select("doc_id", F.lit(1).alias("grade"))))]
    for job in jobs:
        assert job(odd_rows).count() == len(ODD_ROWS)
        assert job(odd_rows.limit(0)).count() == 0
    for rows in (odd_rows, odd_rows.limit(0)):
        mixing.mix(rows, path).count()
        search.search(rows, rows).count()


def test_language_on_held_out_documents(spark, sf001):
    found = queries.document_language(spark, sf001).join(documents(spark, sf001).select("doc_id", "lang", "text"), "doc_id")
    held = found.where("held_out AND length(text) > 40").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert held.first()[0] > 0.98


def test_repeated_words_equal_a_plain_count():
    rng = random.Random(3)
    for _ in range(300):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(0, 14))]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)}
        assert fertility.repeated_words(words) == len(covered)


@pytest.mark.parametrize("copies", [1, 8])
def test_symbol_noise_is_rejected_however_much_there_is(spark, data_root, copies):
    docs = documents(spark, f"{data_root}/sf0.1")
    judged = fertility.judge(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"]).where("NOT base_failed")
    if copies > 1:
        noisy = judged.where("n_symbols > 0.05 * n_words").select("doc_id")
        docs = docs.union(docs.join(noisy, "doc_id").crossJoin(spark.range(copies - 1)).select(docs.columns))
        judged = fertility.judge(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id"]).where("NOT base_failed")
    kept = {r.noisy: r.share for r in judged.groupBy((F.col("n_symbols") > 0.05 * F.col("n_words")).alias("noisy"))
            .agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[True] < 0.15 and kept[False] > 0.99


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_near_duplicates_equal_all_pairs(spark, data_root, table):
    docs = documents(spark, f"{data_root}/{table}")
    sets = {}
    for i, text in docs.select("doc_id", "text").where("doc_id IS NOT NULL").collect():
        words = (text or "").encode().lower().split()
        sets[i] = set(zip(words, words[1:])) if len(words) > 1 else {tuple(words)} - {()}
    group = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            small, large = sorted((len(sets[i]), len(sets[j])))
            if j < i and small and group[i] != group[j] and small >= 0.8 * large:
                both = len(sets[i] & sets[j])
                if 100 * both >= 80 * (small + large - both):
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = {k: new if g == old else g for k, g in group.items()}
    found = near_duplicates.near_duplicates(docs, length=2).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: r.component_id for r in found} == group


def test_shingle_sets_of_more_texts_than_16_bits_count():
    texts = pa.array([f"page {i} of many" for i in range(70_000)])
    shingles, counts = near_duplicates.shingle_sets(texts, 2)
    assert (counts == 3).all()
    tail, _ = near_duplicates.shingle_sets(texts.slice(69_000), 2)
    assert (shingles[-3_000:] == tail).all()
    assert len(near_duplicates.signatures(shingles, counts)[1]) == len(texts)


def test_neighbourhoods_in_several_blocks_keep_their_groups(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 8)
    words = [f"w{i}" for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join([*words, f"end{i}"])) for i in range(40)], "doc_id long, text string")
    assert {r.component_id for r in near_duplicates.near_duplicates(docs).collect()} == {0}


def test_base_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    parts = ["a", "b.c", "@", "x@y.zz", ".", "1", "10.2.3.4", "256.1.1.1", "+1 (275) 555-5927", "4736962573099581", " ", "-", "+", "99"]
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 12)))
        want = [(m.start(), 0, m.end()) for m in email.finditer(text)]
        want += [(m.start(), 1, m.end()) for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in personal_data.base_spans(text) if s[1] < 2] == sorted(want)


def test_secrets_are_found_without_labels(spark):
    # Invented keys among invented prose and ordinary numbers.
    rows = [(i, f'some words token = "{random.Random(i).randbytes(20).hex()}" and 1234567 of them in 2021-10-11 again') for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    cleaned = personal_data.redact(docs, personal_data.learn(docs)).collect()
    assert all(r.text == 'some words token = "[IDENTIFIER]" and 1234567 of them in 2021-10-11 again' for r in cleaned)


def test_mix_meets_weights_and_passes_shortages_to_siblings_first(spark):
    rows = [(i, "x" * 40, *leaf) for i, leaf in enumerate([("a", "en")] * 600 + [("a", "de")] * 50 + [("b", "en")] * 1350)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string")
    chosen = mixing.mix(docs, {"domain": F.col("domain"), "lang": F.col("lang")}, share=0.4, max_epochs=2)
    read = {(r.domain, r.lang): r.n for r in chosen.groupBy("domain", "lang").agg(F.sum("copies").alias("n")).collect()}
    assert read == {("a", "en"): 300, ("a", "de"): 100, ("b", "en"): 400}
    again = mixing.mix(docs, {"domain": F.col("domain"), "lang": F.col("lang")}, share=0.4, max_epochs=2)
    assert chosen.exceptAll(again).count() == 0


def test_a_branch_left_out_gives_its_budget_to_the_others(spark):
    rows = [(i, "x" * 40, *leaf) for i, leaf in enumerate([("a", "en")] * 1000 + [("a", "de")] * 200 + [("b", "en")] * 800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string, lang string")
    chosen = mixing.mix(docs, {"domain": F.col("domain"), "lang": F.col("lang")}, share=0.5, max_epochs=4, weights={("a", "en"): 0.0})
    read = {(r.domain, r.lang): r.n for r in chosen.groupBy("domain", "lang").agg(F.sum("copies").alias("n")).collect()}
    assert sum(read.values()) == 1000 and read[("a", "de")] == 500


def test_only_letters_make_a_language():
    profiles = {"en": language.top_ngrams("the cat", 300), "zh": language.top_ngrams("\U00020001\U00020002", 300)}
    identify = language.Identifier(profiles)
    flag, heart = "\U0001F3F4\U000E0067\U000E0062\U000E007F", "\u2764\U000E0100"
    assert identify(flag) == identify(heart) == (language.UNKNOWN, 0.0)
    assert identify("\U00020001")[0] == "zh" and identify("the")[0] == "en"


def test_shared_weights_and_thresholds_equal_a_plain_fit():
    rng = np.random.default_rng(2)
    present = rng.random((600, 4)) < 0.5
    grades = (present @ np.array([1.5, -1.0, 0.5, 0.0]) + rng.logistic(size=600)[:] > np.array([[-0.5], [1.0]])).sum(0)
    texts = [np.flatnonzero(row).astype(np.uint32) for row in present]
    model = quality.OrdinalModel.fit(texts, grades, rounds=3000, rate=0.02, penalty=0)

    def loss(v):
        reach = np.concatenate([np.zeros((600, 1)), quality.sigmoid(v[4:] - (present @ v[:4])[:, None]), np.ones((600, 1))], 1)
        return -np.log(reach[np.arange(600), grades + 1] - reach[np.arange(600), grades]).mean()

    v, step = np.array([0, 0, 0, 0, -0.5, 0.5]), 1e-5
    for _ in range(3000):  # plain descent along numerical slopes
        v = v - np.array([(loss(v + step * e) - loss(v - step * e)) / (2 * step) for e in np.eye(6)])
    assert np.allclose([model.weights[i] for i in range(4)], v[:4], atol=0.05) and np.allclose(model.thresholds, v[4:], atol=0.05)
    assert (np.diff(model.thresholds) > 0).all()


def test_grades_on_held_out_ratings(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs, grades = documents(spark, tables), queries.grades(spark.read.parquet(f"{tables}/labels.parquet"))
    held = F.col("doc_id") % 4 == 0
    graded = quality.grade_documents(docs.where(held), quality.learn(docs, grades.where(~held))).join(grades, "doc_id")
    selected = {r.grade: r.share for r in graded.groupBy("grade").agg(F.avg(F.col("selected").cast("int")).alias("share")).collect()}
    assert selected[2] > 0.99 and selected[1] > 0.9 and selected[0] < 0.15


# Made up for the test: a small grammar, so that the order of words carries meaning.
GRAMMAR = [["the", "a", "every"], ["old", "small", "red", "quiet"], ["dog", "sailor", "teacher", "farmer", "bird"],
           ["sees", "follows", "paints", "likes"], ["the", "a", "this"], ["river", "house", "garden", "boat", "song"], ["."]]


def grammatical(rng: random.Random) -> str:
    return " ".join(rng.choice(words) for _ in range(rng.randint(8, 20)) for words in GRAMMAR)


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(2)
    rows = [(i, grammatical(rng)) for i in range(400)]
    return pseudo_likelihood.learn(spark.createDataFrame(rows, "doc_id long, text string"))


def test_shuffled_words_score_below_every_ordinary_text(spark, language_model):
    rng = random.Random(3)
    texts = [grammatical(rng) for _ in range(50)]
    shuffled = [" ".join(rng.sample(t.split(), len(t.split()))) for t in texts]
    rows = spark.createDataFrame(list(enumerate(texts + shuffled)), "doc_id long, text string")
    score = {r.doc_id: r.mean_log_likelihood for r in pseudo_likelihood.score(rows, language_model).collect()}
    assert max(score[i] for i in range(50, 100)) < min(score[i] for i in range(50)) - 1


def test_likelihood_sums_the_networks_log_probabilities(spark, language_model):
    texts = ["the dog sees", None, " ", "xq zz kkwv", "the dog, 犬と"]
    score = [r for r in pseudo_likelihood.score(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                                language_model).orderBy("doc_id").collect()]
    assert [r.n_scored for r in score] == [3, 0, 0, 3, 5]
    assert score[1].log_likelihood == 0 and score[1].mean_log_likelihood is None
    _, number, _ = language_model.vocabulary.windows(pa.array(["the dog sees"]))
    line = [pseudo_likelihood.BOUNDARY] * 2 + number.tolist() + [pseudo_likelihood.BOUNDARY] * 2
    plain = 0.0
    network = language_model.network
    for at in range(2, 5):
        near = [line[at - 2], line[at - 1], line[at + 1], line[at + 2]]
        hidden = np.tanh(sum(network.places[i][token] for i, token in enumerate(near)))
        group, place = divmod(line[at], pseudo_likelihood.GROUP)
        for weights, bias, chosen in ((network.groups, network.group_bias, group),
                                      (network.within[group], network.bias[group], place)):
            e = np.exp(weights @ hidden + bias)
            plain += math.log(e[chosen] / e.sum())
    assert math.isclose(score[0].log_likelihood, plain, rel_tol=1e-4)


def test_gradient_equals_differences():
    rng = np.random.default_rng(4)
    context, own = rng.integers(0, 200, (50, 4)), rng.integers(0, 200, 50)
    network = pseudo_likelihood.Network.start(np.ones(pseudo_likelihood.TOKENS))
    network = pseudo_likelihood.Network(network.flat.astype(np.float64))
    slope = network.gradient(context, own)
    for i in rng.choice(np.flatnonzero(np.abs(slope) > 1e-3), 20):
        low, high = (pseudo_likelihood.Network(network.flat + step * (np.arange(len(slope)) == i)) for step in (-1e-4, 1e-4))
        expected = (low.log_probability(context, own).mean() - high.log_probability(context, own).mean()) / 2e-4
        assert math.isclose(slope[i], expected, rel_tol=1e-3)


def test_search_equals_scoring_every_document(spark, sf001):
    docs = documents(spark, sf001)
    asked = docs.where("doc_id % 50 = 0")
    found = search.search(docs, asked, k=5).toPandas()
    texts = {i: Counter(re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
             for i, t in docs.select("doc_id", "text").collect()}
    n, df = len(texts), Counter(w for words in texts.values() for w in words)
    size = {i: sum(c.values()) for i, c in texts.items()}
    average = sum(size.values()) / n
    for query in (r.doc_id for r in asked.select("doc_id").collect()):
        scores = [sum(math.log1p((n - df[w] + 0.5) / (df[w] + 0.5)) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * size[i] / average))
                      for w in texts[query] if w in c) for i, c in texts.items() if i != query]
        best = sorted((s for s in scores if s > 0), reverse=True)[:5]
        assert np.allclose(found[found.query_id == query].sort_values("rank")["score"], best, rtol=1e-5)


def test_pipeline_keeps_the_tables_own_columns_and_unlabelled_corpora(spark, data_root):
    own = {c: F.concat(F.lit("own "), F.col("doc_id")) for c in ("passed", "score", "lang_pred", "tokens", "copies", "place_of_id", "place")}
    docs = documents(spark, f"{data_root}/sf0.001").withColumns(own)
    for name, stage in (s for s in corpus_pipeline.STAGES if s[0] in ("language", "near duplicates", "source mix")):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and kept.count() > 0
        assert kept.where(" OR ".join(f"{c} != concat('own ', doc_id)" for c in own)).count() == 0, name
        assert stage(spark, docs.limit(0), "").count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_language(spark, unlabelled, "").count() == docs.count()


def test_pipeline_stages_take_effect(spark, data_root):
    docs = documents(spark, f"{data_root}/odd")
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns and 0 < kept.count() <= docs.count()
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "").where("doc_id IS NOT NULL")
    assert once.count() == once.select("doc_id").distinct().count() < docs.count()
    assert "token_ids" in corpus_pipeline.run(spark, f"{data_root}/odd").columns


def test_search_ranks_common_and_rare_words_exactly():
    """Texts made up for the test: words from very common to rare, and a group of copies that tie."""
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.3, 60) % 5_000) for _ in range(700)] + ["w1 w2 w77 copy"] * 150
    hashed, lengths = search.hashed_words(pa.array(texts), search.PUNCTUATION)
    terms, doc, counts = search.postings(hashed, lengths)
    own, starts, df = np.unique(terms, return_index=True, return_counts=True)
    row = dict(zip(search.SHARD, (pa.py_buffer(a.tobytes()) for a in (
        np.arange(len(texts)), lengths.astype(np.int32), own, starts.astype(np.int32), doc.astype(np.int32), counts.astype(np.int32)))))
    weights = np.log1p((len(texts) - df + 0.5) / (df + 0.5))
    full = np.zeros((len(texts), len(own)))
    full[doc, np.searchsorted(own, terms)] = counts * 2.2 / (counts + 1.2 * (0.25 + 0.75 * lengths[doc] / lengths.mean()))
    shard = search.Shard(row, lengths.mean(), own, weights)
    assert 0 < shard.table.shape[1] < len(own)
    asked = [(i, np.searchsorted(own, terms[doc == i])) for i in range(0, len(texts), 7)]
    nothing = [(np.zeros(0, np.int64), np.zeros(0))] * len(asked)
    for (i, words), (ids, scores) in zip(asked, shard.search(asked, 10, nothing), strict=True):
        plain = (full[:, words] * weights[words]).sum(axis=1).round(9)
        plain[i] = 0
        best = np.lexsort((np.arange(len(texts)), -plain))[:10]
        assert np.allclose(scores, plain[best]) and (i < 700 or list(ids) == list(best) and len(set(scores)) == 1)


def test_search_orders_copies_by_id_across_shards(spark, monkeypatch):
    """Texts made up for the test: each comes five times, with other texts beside it in every shard."""
    monkeypatch.setattr(search, "SHARD_BYTES", 20_000)
    rng = np.random.default_rng(6)
    texts = [" ".join(f"w{int(i)}" for i in rng.zipf(1.2, 80) % 2_000) for _ in range(60)]
    rows = [(i, texts[i % 60] if i % 4 else " ".join(rng.permutation(texts[i % 60].split()))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(2)
    found = search.search(docs, docs.where("doc_id < 60"), k=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.doc_id) for r in found] == [(q, q + 60 * c) for q in range(60) for c in range(1, 5)]
