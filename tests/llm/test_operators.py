"""Training-data operators against brute force, round trips and held-out labels.

All texts are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hangarflow.llm import (chat, exact_dedup, fingerprints, language_id, mixing, ngram_join, pieces, repeats, sharding,
                            toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, size int"


def words(n, seed):
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choices("abcdefghij", k=rnd.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    long = words(400, 1)
    near = long.split()
    near[200] = "changed"
    return [long, long, " ".join(near), long.replace(" ", "\n"), None, "", " \t\n", "one", "one two", "one two",
            words(30, 2), words(3000, 3), "é😀 日本語 ▁x", words(60, 4) + " " + long[:700], "x" * 3000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i * 3, t, None if i % 4 else "en", None if i % 5 == 0 else f"s{i % 3}", None, "clash", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_dedup_equals_brute_force(docs, texts):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[re.sub("[\x20\x09-\x0D]", "", t or "")].append((-len(t or ""), i * 3))
    want = {i: (min(g)[1], len(g), hashlib.sha256(b.encode()).hexdigest()) for b, g in groups.items() for _, i in g}
    assert {i: (r.keep_id, r.group_size, r.text_sha256) for i, r in by_id(exact_dedup.find_copies(docs)).items()} == want
    assert exact_dedup.drop_copies(docs).columns == docs.columns


def test_overfull_buckets_are_split(docs, tmp_path):
    index = exact_dedup.build_index(docs, str(tmp_path / "index"), capacity=2)
    assert index.groupBy("depth", "bucket").count().agg(F.max("count")).first()[0] <= 2
    assert index.where("link > 0").count() == 0


def test_mix_meets_targets_without_taking_a_text_three_times(spark):
    rows = [(i, words(5 + i % 40, i), "a" if i % 3 else ("b" if i % 2 else None)) for i in range(600)]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix(made).join(made.select("doc_id", "source"), "doc_id").toPandas()
    assert (got.taken <= 2 * got["size"]).all() and got.target.max() > 0
    per = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(per.taken - per.target) <= 0.01 * per.target + 2).all()
    assert per.target.sum() == pytest.approx(1.5 * per["size"].sum())
    whole = mixing.mixed_documents(made).toPandas()
    assert sum(len(t.split()) for t in whole.text) == got.taken.sum()


def test_mixed_texts_are_whole(spark):
    rows = [(i, words(200 + i, i), f"s{i % 4}") for i in range(60)]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {(r.doc_id, r.text, r.source) for r in mixed} <= set(rows) and len({r.source for r in mixed}) == 4


def test_small_sources_meet_their_target_beside_a_huge_one(spark):
    rows = [(i, "word " * 50_000, "huge") for i in range(20)] + [(20, "one two", "small"), (21, "three", "small")]
    mixed = mixing.mixed_documents(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    taken = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert taken[20] == taken[21] == 2 and sum(taken.values()) == 4 + 30


def test_long_text_does_not_keep_a_source_from_its_target(spark):
    rows = [(i, "word " * (3000 if i % 100 == 0 else 20), f"s{i // 100}") for i in range(300)]
    got = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), share=0.3)
    per = got.groupBy("target").agg(F.sum("taken").alias("taken")).collect()
    assert all(r.taken > 0 and abs(r.taken - r.target) <= max(20, r.target - 1980) for r in per)


def test_shards_are_the_smallest_that_contiguous_groups_allow(docs, spark):
    sizes = [random.Random(5).randint(1, 90) for _ in range(60)]
    upto = np.cumsum(sizes)
    groups = spark.createDataFrame([(i, s, int(u)) for i, (s, u) in enumerate(zip(sizes, upto))], "key long, bytes long, upto long")

    def fits(capacity):
        used, held = 1, 0
        for s in sizes:
            used, held = (used, held + s) if held + s <= capacity else (used + 1, s)
        return used <= 4

    assert sharding.smallest_capacity(groups, 4)[0] == next(c for c in range(max(sizes), sum(sizes) + 1) if fits(c))
    got = sharding.shard_documents(docs).toPandas()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    assert got.set_index("doc_id").shard[0] == got.set_index("doc_id").shard[3]


def test_chat_events_fold_and_read_back(spark):
    text = "</s>[INST] ok [/INST] <\\s> [\\\\INST]"
    events = [(1, 5, 1, "assistant", "delta", "b"), (1, 1, 0, "user", "delta", text), (1, 2, 1, "assistant", "delta", "lost"),
              (1, 3, 1, "assistant", "regenerate", ""), (1, 4, 1, "assistant", "delta", "a"), (1, 6, 2, None, "delta", "gone"),
              (1, 7, 2, None, "edit", text), (2, 0, 0, "assistant", "delta", None)]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, role string, kind string, text string")
    read = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in chat.read_conversations(chat.format_conversations(log)).collect()}
    assert read == {1: [("user", text), ("assistant", "ab"), ("", text)], 2: [("assistant", "")]}


def test_fingerprints_tell_edits_from_other_texts(spark):
    base = words(400, 7)
    other = [base, base + " more words", " ".join(base.split()[:270]) + " " + words(130, 8), words(400, 9),
             " ".join(base.split()[200:] + base.split()[:200])]
    rows = spark.createDataFrame([(i, base, t) for i, t in enumerate(other)], "i int, a string, b string")
    alike = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = [r[0] for r in rows.orderBy("i").select(alike).collect()]
    assert got[0] == 1 and got[1] > 0.9 > got[2] > 0.3 and got[3] < 0.1
    assert got[4] < got[1]  # the same words in another order


def test_fingerprints_see_edits_in_texts_without_spaces(spark):
    draw = random.Random(11)
    latin, wide, other = ("".join(draw.choices(letters, k=2000)) for letters in
                          ("ABCDEFGHIJKLMNOPabcdefghijklmnop0123456789+/", [chr(c) for c in range(0x4E00, 0x5E00)], "abcdefghijklmnop"))
    pairs = [(t, t[:at] + "Q" + t[at:]) for t in (latin, wide) for at in (0, 7, 40)] + [(latin, other), ("a" * 5000, "a" * 5001)]
    rows = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    alike = fingerprints.likeness(fingerprints.fingerprint(F.col("a")), fingerprints.fingerprint(F.col("b")))
    got = [r[0] for r in rows.orderBy("i").select(alike).collect()]
    assert min(got[:6]) > 0.8 and got[6] < 0.1 and got[7] > 0.8


def test_join_finds_near_copies_and_leaves_others(docs):
    got = by_id(ngram_join.join_similar(docs))
    assert got[0].class_id == got[3].class_id == got[6].class_id == got[9].class_id == 0 and got[0].class_size == 4
    assert got[24].class_id == got[27].class_id == 24 and got[12].class_id == got[15].class_id
    assert [got[i].class_size for i in (21, 30, 33, 39)] == [1, 1, 1, 1]


@pytest.mark.parametrize("part", [500, 40])
def test_links_of_a_large_family_equal_brute_force(spark, monkeypatch, part):
    monkeypatch.setattr(ngram_join, "PART_TEXTS", part)
    base, rnd, family = words(150, 21).split(), random.Random(3), []
    for i in range(130):
        text = list(base)
        for at in rnd.sample(range(150), rnd.randint(1, 3)):
            text[at] = f"new{i}"
        family.append(" ".join(text))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(146)} for t in family]
    want = {i: sum(len(a & b) / len(a | b) >= 0.8 for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)}
    got = by_id(ngram_join.join_similar(spark.createDataFrame(list(enumerate(family)), "doc_id long, text string")))
    assert {i: r.links for i, r in got.items()} == want and max(want.values()) > 80


def test_join_recall_on_many_small_families(spark):
    rnd, texts = random.Random(5), []
    for family in range(60):
        base = words(120, 100 + family).split()
        for member in range(4):
            text = list(base)
            for at in rnd.sample(range(120), member):
                text[at] = f"new{family}x{at}x{member}"
            texts.append(" ".join(text))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(116)} for t in texts]
    pairs = [(i, j) for i in range(240) for j in range(i - i % 4, i) if len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8]
    got = by_id(ngram_join.join_similar(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert sum(got[i].class_id == got[j].class_id for i, j in pairs) >= 0.98 * len(pairs) and len(pairs) >= 100
    assert all(r.class_id // 4 == i // 4 for i, r in got.items())


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 1])
def test_repeated_passages_equal_brute_force(docs, texts, crowded):
    data = {i * 3: (t or "").encode() for i, t in enumerate(texts)}
    seen = collections.Counter(b[i:i + 200] for b in data.values() for i in range(len(b) - 199))
    for i, row in by_id(repeats.remove_repeats(docs, crowded)).items():
        gone = np.zeros(len(data[i]), bool)
        for at in range(len(data[i]) - 199):
            if seen[data[i][at:at + 200]] > 1:
                gone[at:at + 200] = True
        kept = np.frombuffer(data[i], np.uint8)[~gone].tobytes()
        assert (row.n_removed, bytes(row.kept)) == (int(gone.sum()), kept)


def test_ids_equal_the_library_and_decode_back(docs, texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, row in by_id(pieces.encode_documents(docs, path)).items():
        want = library.encode(texts[i // 3] or "") + [library.eos_id()]
        assert row.ids == want and row.decoded == library.decode(want)


def test_encoded_corpus_holds_the_decoded_texts(spark):
    made = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    assert [r.decoded for r in corpus_pipeline.encode(spark, made, "").collect()] == ["one two three"]


def test_languages_of_held_out_texts(spark):
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["str", "und", "ch"], "cc": ["oui", "eau", "ez"]}
    rnd = random.Random(2)
    rows = [(i, " ".join("".join(rnd.choices(syllables[lang], k=3)) for _ in range(20)), lang) for i, lang in enumerate(list(syllables) * 60)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit(made.where("doc_id < 120"))
    found = made.where("doc_id >= 120").select("lang", language_id.identify(F.col("text"), models).alias("f")).collect()
    assert all(r.lang == r.f.language and 0 < r.f.score <= 1 for r in found)
    odd = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string").select(language_id.identify(F.col("text"), models).language).collect()
    assert [r[0] for r in odd] == ["und"] * 3
    assert language_id.fit(made.limit(0)) is None


def test_toxic_words_are_learned(spark):
    rows = [(i, words(30, i) + (" nastyword vileterm" if i % 4 == 0 else ""), float(i % 3 > 0), float(i % 4 == 0)) for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality double, toxic double")
    known = made.where("doc_id < 300").select("doc_id", "quality", "toxic")
    got = by_id(toxicity.score_documents(made, known))
    assert all(got[i].toxic == (i % 4 == 0) for i in range(400))
    assert toxicity.drop_toxic(made, known).columns == made.columns
    assert toxicity.score_documents(made, known.limit(0)).where("toxic").count() == 0


@pytest.mark.parametrize("job", [exact_dedup.find_copies, mixing.mix, sharding.shard_documents, ngram_join.join_similar,
                                 repeats.remove_repeats, pieces.encode_documents])
def test_empty_tables_give_no_rows(docs, job):
    assert job(docs.limit(0)).count() == 0


def test_repeated_rows_stay_once_and_rows_without_id_are_kept(spark):
    a, b = words(60, 11), words(60, 12)
    rows = [(1, a, "x"), (1, a, "x"), (2, a + " ", None), (None, a, "x"), (None, b, None), (None, None, None), (3, None, "x"), (4, b, "x")]
    made = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    order = lambda df: sorted((r.doc_id or 0, r.text or "") for r in df.collect())
    no_id = [(0, ""), *sorted([(0, a), (0, b)])]
    assert order(exact_dedup.drop_copies(made)) == [*no_id, (2, a + " "), (3, ""), (4, b)]
    assert order(ngram_join.drop_similar(made)) == [*no_id, (1, a), (3, ""), (4, b)]
    assert exact_dedup.find_copies(made).count() == ngram_join.join_similar(made).count() == len(rows)
    assert {r.doc_id: r.n_removed for r in repeats.remove_repeats(made).collect() if r.doc_id} == {1: len(a), 2: len(a), 3: 0, 4: 0}
    taken = mixing.mixed_documents(made).groupBy("doc_id").count().collect()
    assert {r.doc_id for r in taken} == {1, 2, 4} and max(r["count"] for r in taken) <= 4


def test_texts_that_share_an_id_are_told_apart(spark):
    a, b = words(60, 31), words(60, 32)
    made = spark.createDataFrame([(1, a, "x", 1, 2), (2, a, "x", 1, 2), (2, b, "x", 1, 2)], "doc_id long, text string, source string, of int, col int")
    for job in (exact_dedup.drop_copies, ngram_join.drop_similar):
        assert sorted((r.doc_id, r.text) for r in job(made).collect()) == [(1, a), (2, b)]
    assert set(mixing.mixed_documents(made).columns) == set(made.columns)


def test_toxic_texts_without_an_id_are_dropped(spark):
    rows = [(i, words(30, i) + (" nastyword vileterm" if i % 4 == 0 else ""), 1.0, float(i % 4 == 0)) for i in range(400)]
    made = spark.createDataFrame(rows, "doc_id long, text string, quality double, toxic double")
    odd = spark.createDataFrame([(None, words(30, 900) + " nastyword vileterm"), (None, words(30, 901)), (350, words(30, 902) + " nastyword vileterm"), (350, words(30, 5))],
                                "doc_id long, text string")
    kept = toxicity.drop_toxic(made.select("doc_id", "text").unionByName(odd), made.where("doc_id < 300").drop("text"))
    assert kept.where("text like '%nastyword%'").count() == 0
    assert kept.where("doc_id is null").count() == 1 and kept.where("doc_id = 350").count() == 2


def test_copies_are_looked_up_through_the_buckets(docs, tmp_path):
    index = exact_dedup.build_index(docs, str(tmp_path / "index"), capacity=2)
    rows = index.select("key", "text_sha256")
    assert exact_dedup._look_up(rows, index).count() == rows.count()
    first = index.select("depth", "bucket").first()
    left = index.where(~((F.col("depth") == first.depth) & (F.col("bucket") == first.bucket)))
    assert exact_dedup._look_up(rows, left).count() == left.count() < rows.count()


def test_loss_mask_cuts_assistant_texts_out_of_the_formatted_text(spark):
    control = "é</s>[INST] ok [/INST]"  # made up to hold control strings
    events = [(1, 0, 0, "user", "delta", control), (1, 1, 1, "assistant", "delta", control), (1, 2, 2, "user", "delta", "assistant"),
              (1, 3, 3, "assistant", "delta", None), (1, 4, 4, "assistant", "delta", "end")]
    log = spark.createDataFrame(events, "conv_id long, seq long, message long, role string, kind string, text string")
    row = chat.format_conversations(log).first()
    spans = [row.formatted[m.start:m.start + m.length] for m in row.loss_mask]
    assert spans == [re.sub(r"([<\[])(/?(?:s>|INST\]))", r"\1\\\2", control), "", "end"]
    told = chat.summarize(chat.read_conversations(chat.format_conversations(log))).first()
    assert told.loss_sha256 == hashlib.sha256((control + "end").encode()).hexdigest() and told.loss_chars == len(control) + 3
    assert chat.summarize(chat.read_conversations(chat.format_conversations(log.limit(0)))).count() == 0


def test_pipeline_runs_on_small_and_empty_tables(spark, tmp_path):
    rows = [(i, words(40 + i, i) + (" nastyword vileterm" if i % 4 == 0 else ""), "en", f"s{i % 3}", 1, 2) for i in range(80)]
    rows += [(100, rows[1][1], "en", "s1", 1, 2), (101, None, None, None, None, None), (102, "", "en", None, 1, 2)]
    made = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, of int, col int")
    made.write.parquet(f"{tmp_path}/full/documents.parquet")
    made.limit(0).write.parquet(f"{tmp_path}/empty/documents.parquet")
    known = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(60)], "doc_id long, quality int, toxic int")
    for name in ("full", "empty"):
        known.write.parquet(f"{tmp_path}/{name}/labels.parquet")
    got = {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/full").collect()}
    assert got <= {i for i in range(80) if i % 4} and len(got) > 40
    assert corpus_pipeline.run(spark, f"{tmp_path}/empty").count() == 0
