"""Classifiers, sharding, mixing, pseudonyms, spots and the language model on small rows."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelhouse.llm import language_model, mixing, pseudonyms, quality, sharding, spotsigs, toxicity


def labelled(spark, n: int = 400):
    """Invented texts; label 1 holds one of two marker words."""
    rng = random.Random(1)
    rows = []
    for i in range(n):
        words = rng.choices([f"word{j}" for j in range(50)], k=30)
        marked = i % 3 == 0
        if marked:
            words[rng.randrange(30)] = rng.choice(["zorgal", "mivtok"])
        rows.append((i, " ".join(words), int(marked)))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


@pytest.mark.parametrize("train", [toxicity.train_toxicity, quality.train_quality])
def test_classifiers_learn_held_out_texts(spark, train):
    rows = labelled(spark)
    labels = rows.select("doc_id", "label").where("doc_id % 4 <> 0").unionByName(spark.createDataFrame([(None, 1), (5, None)], "doc_id long, label int"))
    model = train(rows.select("doc_id", "text"), labels, label="label")
    held = rows.where("doc_id % 4 = 0").withColumn("score", model.score("text")).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in held) >= 0.95 * len(held)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(model.score("text").alias("s")).collect()
    assert odd[0].s == odd[1].s and 0 <= odd[0].s <= 1
    nothing = train(rows, labels.where("false"), label="label")
    assert rows.limit(2).select(nothing.score("text").alias("s")).first().s == pytest.approx(0.5)


@pytest.mark.parametrize("n", [1, 2, 3, 17, 1000])
def test_permutation_is_one_to_one(spark, n):
    places = [r.p for r in spark.range(n).select(sharding.permute(F.col("id"), n, 9).alias("p")).collect()]
    assert sorted(places) == list(range(n))


def test_shards_are_even_gapless_and_independent_of_partitions(spark):
    rows = [(i, f"t{i}", 7) for i in range(101)] + [(None, None, 7), (None, None, 7), (5, "t5", 7)]
    table = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    one, two = (sorted(map(tuple, sharding.shard_rows(table.repartition(k), 4).collect()), key=str) for k in (1, 7))
    assert one == two and len(one) == len(rows)
    for shard in range(4):
        slots = sorted(r[3] for r in one if r[2] == shard)
        assert slots == list(range(26))
    assert sharding.shard_rows(table.where("false"), 4).count() == 0


def test_mix_meets_its_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(["w"] * rng.randint(0, 90)), rng.choice(["a", "a", "a", "a", "B", "c", None]), 0) for i in range(600)] + [(600, None, "a", 0)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, size int")).collect()
    assert len(mixed) == 601 and {r.copies for r in mixed} <= {0, 1, 2}
    size = Counter()
    for r in mixed:
        size[r.source] += r.size
    # Weights 3, 1, 2, 3 for B, a, c and the null source.
    weight = {"B": 3, "a": 1, "c": 2, None: 3}
    total, full = 1.5 * sum(size.values()), set()
    while True:
        level = (total - sum(2 * size[s] for s in full)) / sum(w for s, w in weight.items() if s not in full)
        more = {s for s, w in weight.items() if s not in full and level * w > 2 * size[s]}
        if not more:
            break
        full |= more
    for s, w in weight.items():
        target = 2 * size[s] if s in full else level * w
        own = [r for r in mixed if r.source == s]
        assert own[0].target == pytest.approx(target)
        assert sum(r.copies * r.size for r in own) == pytest.approx(target, abs=60)


def test_pseudonyms_keep_format_links_and_checks(spark):
    # All values are made up for the test.
    values = ["a.b7@x.com", "+1 (403) 555-9312", "4650195898803591", "42.140.26.133", "2024-02-29", "29.02.2024", "123-45-6789"]
    untouched = ["4650195898803592", "999.1.1.1", "2023-02-30", "v2.0.1", "x"]
    rows = [(i, f"see {v}, ok") for i, v in enumerate(values + untouched)] + [(50, " / ".join(values)), (51, None), (52, "")]
    found = {r.doc_id: r for r in pseudonyms.pseudonymize(spark.createDataFrame(rows, "doc_id long, text string"), "secret").collect()}
    new = []
    for i, value in enumerate(values):
        assert found[i].text.startswith("see ") and found[i].text.endswith(", ok") and len(found[i].kinds) == 1
        new.append(found[i].text[4:-4])
        assert new[-1] != value
        assert "".join("9" if c.isdigit() else c for c in new[-1]) == "".join("9" if c.isdigit() else c for c in value) or i in (0, 3)
    assert found[50].text == " / ".join(new)
    digits = [int(c) for c in reversed(new[2])]
    assert sum(d if k % 2 == 0 else d * 2 - 9 * (d > 4) for k, d in enumerate(digits)) % 10 == 0
    assert all(found[len(values) + k].text == f"see {v}, ok" for k, v in enumerate(untouched))
    assert found[51].text is None and found[52].text == ""


def test_numbers_next_to_cards_and_phones_do_not_hide_them(spark):
    # All values are made up for the test.
    card, spaced, amex, phone = "4650195898803591", "4650 1958 9880 3591", "3782-822463-10005", "403-555-9312"
    texts = {f"{card} {card}": 2, f"order 17 {card}": 1, f"{card} 12/27 123": 1, f"{spaced} 123": 1, f"2024 {spaced} {spaced}": 2, f"5 {amex} 1234": 1,
             f"{phone} 2024": 1, f"17 {phone} {phone}": 2, f"{phone}-12": 1, f"{card} {phone}": 2, f"{phone} {spaced}": 2, "46501 95898 803591": 1,
             "4650 1958 9880 3592 18": 0, "17 10.0.0.1 4650195898803592": 1}
    found = pseudonyms.pseudonymize(spark.createDataFrame([(t, t) for t in texts], "before string, text string"), "secret").collect()
    for r in found:
        assert len(r.kinds) == texts[r.before], r
        assert not any(v in r.text for v in (card, spaced, amex, phone)), r
        assert len(r.text) == len(r.before) or "address" in r.kinds
    new = {r.before: r.text for r in found}
    same = new[f"{card} {card}"].split()
    assert same[0] == same[1] == new[f"order 17 {card}"][9:]
    assert new[f"{phone} 2024"].endswith(" 2024") and new[f"2024 {spaced} {spaced}"].startswith("2024 ")


def test_string_permutation_is_one_to_one(spark):
    numbers = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("v"))
    assert numbers.select(pseudonyms.permute_text(F.col("v"), "k").alias("p")).distinct().count() == 10_000


def test_spots_and_their_likeness(spark):
    a = "The red fox is on the lazy dog and a small cat"
    rows = [(a, a.lower() + "!"), (a, "The red fox is on the lazy dog"), (a, "nothing alike here"), ("", None), ("one", "two"), ("", a)]
    frame = spark.createDataFrame(rows, "a string, b string").select(spotsigs.spots("a").alias("a"), spotsigs.spots("b").alias("b"))
    like = [r.s for r in frame.select(spotsigs.likeness("a", "b").alias("s")).collect()]
    assert like[0] == 1 and 0 < like[1] < 1 and like[2:] == [0, 1, 0, 0]
    assert frame.select(spotsigs.likeness("a", "b", at_least=0.9).alias("s")).collect()[1].s == 0


@pytest.mark.parametrize("at_least", [0.5, 0.8])
def test_similar_texts_are_all_found(spark, at_least):
    rng = random.Random(8)
    words = ["the", "of", "a"] + [f"word{i}" for i in range(60)]
    texts: list[str | None] = [None, "", "one", "the end", "the end"]
    for n in (5, 30, 150, 600):
        for _ in range(6):
            base = rng.choices(words, weights=[20, 20, 20] + [1] * 60, k=n)
            texts += [" ".join(base)] * 2 + [" ".join(base[:n - cut] + rng.choices(words, k=cut)) for cut in (1, n // 20, n // 8, n // 4)]
    rows = spark.createDataFrame([*enumerate(texts), (None, "the end")], "doc_id long, text string")
    classes = {r.id: r.class_id for r in spotsigs.text_classes(rows).collect()}
    sets = {r.doc_id: set(r.s) for r in rows.dropna(subset="doc_id").select("doc_id", spotsigs.spots("text").alias("s")).collect()}
    assert classes == {i: min(j for j in sets if sets[j] == sets[i]) for i in sets}
    names = sorted(set(classes.values()))
    wanted = {frozenset((a, b)): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a in names for b in names if a < b}
    found = [(frozenset((r.a, r.b)), r.likeness) for r in spotsigs.similar_classes(rows, at_least).collect()]
    assert len(found) == len(dict(found)) > 10
    assert dict(found) == pytest.approx({pair: like for pair, like in wanted.items() if like >= at_least})


def test_language_model_counts_and_adds_up(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices("the of A b c d e f".split(), weights=[9, 7, 5, 3, 2, 1, 1, 1], k=rng.randint(0, 40))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(80, None), (81, "new words"), (None, "the end")]
    scored = language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 70).collect()
    assert len(scored) == len(rows)
    counts = Counter(w for t in texts[:70] for w in [*t.lower().split(), "<end>"])
    total, kinds = sum(counts.values()), len(counts)
    for r in scored:
        words = [*(dict(rows)[r.id] or "").lower().split(), "<end>"]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (kinds + 1))) for w in words))
        assert r.score < 0


def test_probabilities_sum_to_one_after_every_word(spark):
    """Scores of all texts of up to two words give the matrix of next-word probabilities, but for a change of scale.

    Its largest eigenvalue is 1 exactly if the probabilities after every word sum to 1.
    """
    rng = random.Random(6)
    names = [f"w{i}" for i in range(12)] + ["never"]
    texts = [" ".join(rng.choices(names[:12], weights=range(1, 13), k=rng.randint(0, 30))) for _ in range(60)]
    asked = ["", *names, *[f"{a} {b}" for a in names for b in names]]
    rows = spark.createDataFrame([(i - 1000, t) for i, t in enumerate(texts)] + list(enumerate(asked)), "doc_id long, text string")
    for cell_words in (10**6, 100):
        scored = {r.id: 10**r.score for r in language_model.score_texts(rows, F.col("doc_id") < 0, cell_words=cell_words).collect()}
        chance = {t: scored[i] for i, t in enumerate(asked)}
        after = np.array([[chance[f"{a} {b}"] / chance[a] for b in names] + [1] for a in names] + [[chance[b] for b in names] + [chance[""]]])
        assert max(abs(np.linalg.eigvals(after))) == pytest.approx(1, abs=1e-5)


def test_rare_words_predict_the_next_word(spark):
    # 60 equally frequent first words, each with a second word of its own.
    rows = [(i, f"first{i % 60} second{i % 60}") for i in range(600)] + [(1000, "first7 second7"), (1001, "first7 second8")]
    scored = {r.id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 600).collect()}
    assert min(scored[1000], scored[59]) > scored[1001] + 1


def test_pipeline_stages_keep_columns_and_odd_rows(spark, scratch):
    rows = [(i, f"text number {i} " + "word%d " % (i % 7) * (i % 30), "en", f"s{i % 3}", i) for i in range(60)]
    rows += [(60, None, None, None, None), (61, "", "en", "s1", 0), (None, "a text without id", "en", "s1", 5), (3, rows[3][1], "en", "s0", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Own columns whose names the stages use for something else.
    docs = docs.withColumns({"key": F.lit("own key"), "whole": F.lit("own whole")})
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 5 == 0)) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("x", "text number 7")], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, scratch)
        assert kept.columns[:7] == docs.columns, name
        assert {tuple(r) for r in kept.select("key", "whole").collect()} == {("own key", "own whole")}, name
        assert stage(spark, docs.where("false"), scratch).count() == 0, name
    deduplicated = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert deduplicated.where("doc_id = 3").count() == 1
    assert corpus_pipeline.drop_contaminated(spark, docs, scratch).where("doc_id = 7").count() == 0
