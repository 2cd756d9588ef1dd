import math
import tracemalloc
from collections import Counter

import numpy as np

from citypulse.llm import class_model
from citypulse.llm.class_model import exchange_clusters, learn_classes, score_texts
from citypulse.llm.language import identify_languages, learn_languages
from citypulse.llm.nearest import nearest_vectors
from citypulse.llm.perspective import rotate_perspectives
from citypulse.llm.quality import score_quality, train_quality
from citypulse.llm.words import hash_words


def test_every_speaker_gets_a_perspective(spark):
    # Made-up chat turns.
    turns = [(1, 2, "bo", "yes"), (1, 0, "system", "be kind"), (1, 1, "ann", "tea?<|end|>"), (1, 3, None, None),
             (2, 0, "system", "alone"), (3, None, "ann", "hi"), (3, None, "ann", "hi")]
    rows = {(r["conv_id"], r["speaker"]): r for r in rotate_perspectives(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert set(rows) == {(1, "ann"), (1, "bo"), (1, "unnamed"), (3, "ann")}
    bo = rows[1, "bo"]
    assert bo["text"] == ("<|system|>\nbe kind<|end|>\n<|user ann|>\ntea?< |end|><|end|>\n"
                          "<|assistant|>\nyes<|end|>\n<|user unnamed|>\n<|end|>\n")
    assert [bo["text"][a:b] for a, b in bo["loss_spans"]] == ["yes<|end|>"]
    assert len(rows[3, "ann"]["loss_spans"]) == 2


def test_every_speaker_gets_all_parts(spark):
    # Made-up chat turns: ann speaks once, and turn numbers are missing, repeated or far apart.
    turns = [(c, t, "bo" if i else "ann", f"line {i}") for c in (1, None)
             for i, t in enumerate([None, None, None, 4, 4, 4, 5000])]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    whole = {(r["conv_id"], r["speaker"]): r["text"] for r in rotate_perspectives(table).collect()}
    parts = rotate_perspectives(table, turns_per_part=2).collect()
    assert len(whole) == 4 and len(parts) == 16 and max(r["n_messages"] for r in parts) == 2
    for (conv, speaker), text in whole.items():
        own = sorted((r["part"], r["text"]) for r in parts if (r["conv_id"], r["speaker"]) == (conv, speaker))
        assert "".join(t for _, t in own) == text and text.count("<|end|>") == 7


def test_languages_are_told_apart(spark, make_documents, odd_texts):
    words = {"xx": "aba cada bada abada daba".split(), "yy": "oro tomo moto oroto roto".split()}
    rng = np.random.default_rng(0)
    rows = [(i, " ".join(rng.choice(words[lang], 30)), lang) for i, lang in enumerate(["xx", "yy"] * 60)]
    rows += [(900, None, "xx"), (901, "12", "yy"), (902, "aba", None)]
    learned = learn_languages(spark, spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = ["Aba, BADA!", "moto oro", None, "", "12 !", "qwzk jhgf pwvx kjqz " * 30, "daba bada " * 5000]
    found = sorted(identify_languages(spark, make_documents(asked), learned).collect())
    assert [r["lang_pred"] for r in found[:5]] == ["xx", "yy", "und", "und", "und"]
    assert [r["accepted"] for r in found] == [True, True, False, False, False, False, True]
    assert all(0 <= r["score"] <= 1 for r in found)
    nothing = learn_languages(spark, spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert {r["lang_pred"] for r in identify_languages(spark, make_documents(odd_texts), nothing).collect()} == {"und"}


def test_quality_is_learned(spark, make_documents, odd_texts):
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(f"word{w}" for w in rng.integers(0, 500, 20)) + (" !! !!" if i % 2 else "."), i % 2)
            for i in range(200)] + [(900, None, 1), (901, "x", None)]
    weights = train_quality(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    found = sorted(score_quality(spark, make_documents(["word1 new.", "other !! !!", *odd_texts]), weights).collect())
    assert found[0]["score"] < 0.4 < 0.6 < found[1]["score"]
    assert len(found) == len(odd_texts) + 2 and all(0 <= r["score"] <= 1 for r in found)
    huge = [(900 + i, "word " * 5000, 1) for i in range(40)]  # too long for the sample, wherever they come in its order
    same = train_quality(spark.createDataFrame([*rows, *huge], "doc_id long, text string, label int"), sample_chars=20_000)
    assert (same == train_quality(spark.createDataFrame(rows, "doc_id long, text string, label int"), sample_chars=20_000)).all()
    empty = train_quality(spark.createDataFrame([], "doc_id long, text string, label int"))
    assert {r["score"] for r in score_quality(spark, make_documents(["a"]), empty).collect()} == {0.5}


def test_exchange_finds_alternating_classes():
    pairs = np.zeros((8, 8))
    pairs[:4, 4:] = pairs[4:, :4] = np.random.default_rng(0).integers(5, 50, (4, 4))
    member = exchange_clusters(pairs, 2)
    assert len(set(member[:4])) == len(set(member[4:])) == 1 and member[0] != member[4]


def test_class_model_counts_and_probabilities(spark, make_documents, odd_texts):
    learned = odd_texts[:30]
    settings = {"classes": 4, "clustered_words": 10, "endings": 7, "counted_words": 40}
    model, counts = learn_classes(spark, make_documents(learned), **settings)
    found = sorted(score_texts(spark, make_documents(odd_texts), model, counts).collect())
    tokens = [[*(t or "").encode().lower().split(), b""] for t in odd_texts]
    seen = Counter(w for ws in tokens[:30] for w in ws)
    scale = sum(seen.values()) + len(seen) + 1
    for row, words in zip(found, tokens, strict=True):
        assert (row["n_tokens"], row["n_known"]) == (len(words), sum(w in seen for w in words))
        assert math.isclose(row["base_score"], sum(math.log10((seen[w] + 1) / scale) for w in words))
        assert row["score"] < 0
    # What may follow the start of a text, and an unseen word of each ending, add up to one.
    unseen = [w.decode() for w in {w for ws in tokens for w in ws if w} if w in seen]
    first = np.array([r["score"] for r in score_texts(spark, make_documents(["", *unseen]), model, counts).collect()])
    assert (10 ** first).sum() < 1


def test_rare_words_get_the_class_of_their_neighbours(spark, make_documents):
    # Made-up words: all rare ones end alike; half stand where "ash" does, and half where "oak" does.
    rng = np.random.default_rng(2)
    texts = [" ".join(f"a {rng.choice(['ash', f'{rng.integers(40)}one'])} b {rng.choice(['oak', f'{rng.integers(40, 80)}one'])}"
                      for _ in range(6)) for _ in range(300)]
    for carried in (1000, 10):
        model, words = learn_classes(spark, make_documents(texts), classes=6, clustered_words=5, endings=1,
                                     counted_words=carried)
        kinds = {r["word"]: r["kind"] for r in words.collect()}
        first, second = ({kinds[int(h)] for h in hash_words([b"%done" % i for i in part]).view(np.int64)}
                         for part in (range(40), range(40, 80)))
        assert len(first) == len(second) == 1 and first != second
        right, wrong = sorted(score_texts(spark, make_documents(["a 3one b 50one", "a 50one b 3one"]), model, words)
                              .collect())
        assert right["score"] > wrong["score"] + 1


def test_class_model_of_an_empty_table(spark, make_documents):
    model, counts = learn_classes(spark, make_documents([]))
    assert score_texts(spark, make_documents(["a b", None]), model, counts).count() == 2


def test_nearest_vectors_against_all(spark):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=12).tolist()) for i in range(600)]
    rows += [(600 + i, rows[0][1]) for i in range(40)]
    odd = [(900, None), (901, [0.0] * 12), (902, [math.nan] * 12), (903, [1.0, None] * 6), (904, [1.0])]
    table = spark.createDataFrame([*rows, *odd], "vec_id long, embedding array<double>")
    found = nearest_vectors(spark, table, table.filter("vec_id % 20 = 0"), strip=100).toPandas()
    vectors, hits = np.array([v for _, v in rows]), 0
    for query, part in found.groupby("query_id"):
        distance = np.sqrt(((vectors - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        part = part.sort_values("rank")
        assert part["rank"].tolist() == list(range(1, 11))
        assert np.allclose(part["score"], distance[part["vec_id"]])
        hits += len(set(part["vec_id"]) & set(np.lexsort((np.arange(len(rows)), distance))[:10]))
    assert found["query_id"].nunique() == 32 and hits >= 0.9 * 320
    assert found[found["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(600, 610))


def test_nearest_vectors_of_small_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [3.0, 4.0])], "vec_id long, embedding array<double>")
    found = nearest_vectors(spark, table, table).collect()
    assert len(found) == 6
    assert nearest_vectors(spark, table.limit(0), table.limit(0)).count() == 0


def test_pairs_of_classes_are_collected_without_an_object_for_each_row(spark):
    pairs = spark.range(300_000).selectExpr("cast(id as int) AS pair", "id % 7 AS n")
    tracemalloc.start()
    table = class_model._pair_table(pairs, 600)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert table.ravel()[:8].tolist() == [0, 1, 2, 3, 4, 5, 6, 0] and table.sum() == sum(i % 7 for i in range(300_000))
    assert peak < 30e6
