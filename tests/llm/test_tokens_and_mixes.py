"""Encoding, token files, search, quality, languages and mixing against direct computations."""

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlake.llm import bpe, language, maxscore, mixing, quality, token_files

PASSAGE = " ".join(f"Shared sentence {i}, which many documents repeat." for i in range(300))
TEXTS = [
    None,
    "",
    " ",
    PASSAGE,
    "before" + PASSAGE + "after",
    "ü" + PASSAGE[500:] + "<|endoftext|>" + PASSAGE,
    "  \n\n x  　 it's 's 12³ 😀" * 50,
    "nospace" * 5000,
    " " * 3000 + "end",
]


def test_encoding_equals_the_tokenizers_library(spark):
    definition = bpe.tokenizer_text()
    plain = Tokenizer.from_str(definition)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string")
    assert bpe.shared_chunks(spark, docs.select(F.col("text").cast("binary")), definition, 100)
    for most in (0, 100):
        encoded = bpe.encode_texts(spark, docs, definition, most_shared=most)
        for row in bpe.decode_ids(spark, encoded, definition).collect():
            text = TEXTS[row["doc_id"]] or ""
            assert row["ids"] == plain.encode(text, add_special_tokens=False).ids
            assert row["decoded"] == text
    assert bpe.encode_texts(spark, docs.limit(0), definition).count() == 0


def test_names_of_special_tokens_can_be_ordinary_text():
    coder = bpe.byte_bpe(bpe.tokenizer_text())
    for text in ("a<|endoftext|>b", "<|endof<|endoftext|>text|>", " " * 1_500_000 + "<|endoftext|>"):
        ids = coder.encode(text, special=False)
        assert 50256 not in ids and coder.decode(ids) == text
        assert 50256 in coder.encode(text)


def test_a_run_of_blanks_beyond_the_pattern_matcher():
    text = " " * 1_500_000 + "x"
    coder = bpe.byte_bpe(bpe.tokenizer_text())
    assert coder.encode(text).tolist() == coder.plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_documents_across_blocks(spark, scratch, block):
    files = {"a": [5, 9, 9, 1, 2, 3, 4, 9], "b": [9, 7, 7, 7, 7], "c": [], "d": [1, 9], "e": [9]}
    for name, ids in files.items():
        with open(os.path.join(scratch, name), "wb") as file:
            file.write(np.array(ids, "<u2").tobytes())
    rows = token_files.document_lengths(spark, scratch, 9, block_tokens=block).collect()
    found = sorted((r["file"][-1], r["nth"], r["start"], r["n_tokens"], r["ended"]) for r in rows)
    assert found == [
        ("a", 0, 0, 1, True), ("a", 1, 2, 0, True), ("a", 2, 3, 4, True),
        ("b", 0, 0, 0, True), ("b", 1, 1, 4, False), ("d", 0, 0, 1, True), ("e", 0, 0, 0, True),
    ]


def test_a_token_file_above_two_gigabytes(spark, scratch):
    ends = [5, 700_000_000, 1_100_000_000]
    with open(os.path.join(scratch, "large #1 100%"), "wb") as file:  # zeros between the separators take no disk
        for end in ends:
            file.seek(2 * end)
            file.write(np.array([9], "<u2").tobytes())
        file.truncate(2 * (ends[-1] + 4))
    rows = token_files.document_lengths(spark, scratch, 9).orderBy("nth").collect()
    assert [(r["start"], r["n_tokens"], r["ended"]) for r in rows] == [
        (0, 5, True), (6, ends[1] - 6, True), (ends[1] + 1, ends[2] - ends[1] - 1, True), (ends[2] + 1, 3, False)
    ]


def test_token_files_in_a_store_that_only_spark_opens(spark, scratch):
    with open(os.path.join(scratch, "a"), "wb") as file:
        file.write(np.array([5, 9, 9, 1, 2, 3, 4, 9, 6], "<u2").tobytes())
    link = "fs.viewfs.mounttable.tokens.link./in"
    spark.conf.set(link, f"file://{scratch}")
    try:
        rows = token_files.document_lengths(spark, "viewfs://tokens/in", 9, block_tokens=4).orderBy("nth").collect()
    finally:
        spark.conf.unset(link)
    assert [(r["start"], r["n_tokens"], r["ended"]) for r in rows] == [(0, 1, True), (2, 0, True), (3, 4, True), (8, 1, False)]


def test_top_matches_equal_a_full_comparison(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 12)).round(1)
    vectors[700:900] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(5000, None), (5050, [float("nan")] * 12), (5100, [None] * 12), (None, [1.0] * 12)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = maxscore.top_matches(spark, frame, F.col("vec_id") % 50 == 0, k=5, block_rows=700, query_rows=8)
    whole = np.floor(256 * vectors).astype(int)
    expected = []
    for q in range(0, 1500, 50):
        scores = whole @ whole[q]
        best = [i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:5]
        expected += [(q, r + 1, int(i), int(scores[i])) for r, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected
    few = frame.where("vec_id < 3")
    assert maxscore.top_matches(spark, few, F.col("vec_id") == 0).count() == 2
    assert maxscore.top_matches(spark, frame.limit(0), F.col("vec_id") == 0).count() == 0


def test_a_block_of_equal_vectors_gives_no_more_than_asked():
    same = np.ones((900, 4))
    ids = np.arange(900)[::-1].copy()
    ((places, scores),) = maxscore.best_in_block(same[:1], np.array([0]), same, ids, 5)
    assert ids[places].tolist() == [1, 2, 3, 4, 5] and scores.tolist() == [4] * 5


def test_copies_of_a_text_are_learnt_from_once(spark):
    texts = [f"The {n} birds of the valley sing in the morning, and it is a joy." for n in range(40)] + ["BUY NOW $$$ " * 30]
    once = spark.createDataFrame([(t.encode(),) for t in texts], "text binary")
    many = once.unionAll(spark.createDataFrame([(texts[0].encode(),)] * 60, "text binary"))
    fitted = []
    fit = quality.fit
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(quality, "fit", lambda rows, sound: fitted.append(len(rows)) or fit(rows, sound))
        quality.train(spark, once)
        quality.train(spark, many)
    assert fitted == [len(texts)] * 2


def test_quality_agrees_with_held_out_labels(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "labels"))
    scored = quality.quality_scores(spark, docs).join(labels.withColumnRenamed("quality", "sound"), "doc_id")
    right = scored.select(F.avg(((F.col("quality") >= quality.KEEP) == (F.col("sound") == 1)).cast("double"))).first()[0]
    assert right > 0.98
    odd = spark.createDataFrame([(None, 1), ("", 2), ("x", 3)], "text string, quality int")
    assert quality.quality_scores(spark, odd).count() == 3
    assert quality.quality_scores(spark, odd.limit(0)).count() == 0


def test_languages_of_pages(spark, sf001):
    docs, pages = (spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("documents", "pages"))
    model = language.fit_text_model(docs.where("doc_id % 2 = 0"))
    held_out = docs.where("doc_id % 2 = 1 AND text IS NOT NULL AND n_chars > 100").select("lang", "text").collect()
    guesses = [model.languages[int(np.argmax(model.log_likelihoods(r["text"])))] == r["lang"] for r in held_out]
    assert np.mean(guesses) > 0.95
    found = language.page_languages(spark, pages, model)
    assert found.count() == pages.count()
    path = F.regexp_extract("url", r"/(en|de|fr|es)/", 1)
    judged = found.join(pages, "page_id").where(path != "")
    assert judged.select(F.avg((F.col("lang") == path).cast("double"))).first()[0] > 0.95
    odd = spark.createDataFrame([(1, None, None), (2, "http://[bad", ""), (3, "x", "<html lang='de'>")], "page_id long, url string, html string")
    assert language.page_languages(spark, odd, model).count() == 3
    assert language.page_languages(spark, odd.limit(0), model).count() == 0


def test_hidden_parts_of_a_page_go_once_they_are_closed():
    pages = {
        "a<script>x</script >b<!-- c --><!-- d": "a b <!-- d",
        "<nav>a<nav>b</nav>c</nav><STYLE>d</style>e": " c</nav> e",
        "<script>a<!-- </script> --> b": "  --> b",
        "<template>a": "<template>a",
        "<navy>a</nav>": "<navy>a</nav>",
    }
    assert {page: language.without_hidden(page) for page in pages} == pages
    for opened in ("<nav>", "<!--", "<script><style><template>"):
        assert language.visible_text(opened * (5_000_000 // len(opened))).strip() in ("", opened * (5_000_000 // len(opened)))


def test_pages_without_labelled_documents_keep_the_declared_language(spark):
    none = spark.createDataFrame([], "text string, lang string")
    pages = spark.createDataFrame([(1, None, "<html lang=de>"), (2, None, None)], "page_id long, url string, html string")
    found = language.page_languages(spark, pages, language.fit_text_model(none)).orderBy("page_id").collect()
    assert [tuple(r) for r in found] == [(1, None, None, "de", None), (2, None, None, "none", None)]


def test_a_rare_language_is_in_the_text_model(spark):
    common = spark.range(3000).select(F.concat(F.lit("the bird sings "), "id").alias("text"), F.lit("en").alias("lang"))
    copied = spark.range(3000).select(F.lit("der Vogel singt").alias("text"), F.lit("de").alias("lang"))
    rare = spark.createDataFrame([("lintu laulaa", "fi"), ("fuglinn syngur", "is")], "text string, lang string")
    docs = common.unionAll(copied).unionAll(rare)
    for most in (1, 20):
        model = language.fit_text_model(docs, sample_rows=most)
        assert model.languages == ["de", "en", "fi", "is"]
    assert model.languages[int(np.argmax(model.log_likelihoods("lintu laulaa")))] == "fi"


def test_targets_stop_at_the_cap_and_share_the_excess():
    assert mixing.shared_out([100, 100, 1000], [5, 2, 1], 1500, 2) == [200, 200, 1100]
    assert mixing.shared_out([0, 10], [1, 1], 15, 2) == [0, 15]


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 70_000])
def test_permutations_are_one_to_one(size):
    index = np.arange(size)
    for key in (0, 9):
        out = mixing.permuted(index, np.full(size, size), np.full(size, key))
        assert sorted(out) == index.tolist()


def test_a_mix_meets_its_targets(spark):
    words = [0, 1, 300, 5000, 40, 700] * 40
    sources = ["a", "b", None, "a"] * 60
    rows = [(i if i % 11 else None, " ".join(["w"] * n) if n else None, s, -1) for i, (n, s) in enumerate(zip(words, sources))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    taken = mixing.words_taken(spark, docs, block_words=16).toPandas()
    assert len(taken) == len(rows) and (taken["taken"] <= 2 * taken["size"]).all()
    assert sorted(taken["size"]) == sorted(words)
    by_source = taken.groupby("source_size").agg({"taken": "sum", "target": "first"})
    assert np.allclose(by_source["taken"], by_source["target"], rtol=0.02)
    again = mixing.words_taken(spark, docs, block_words=16).toPandas()
    assert sorted(map(str, taken.values.tolist())) == sorted(map(str, again.values.tolist()))
    assert mixing.words_taken(spark, docs.limit(0)).count() == 0


def test_millions_of_slots_are_spread_over_tasks(spark):
    sources = [mixing.Source(name, 0, blocks, slots=slots) for name, blocks, slots in (("a", 3_000_000, 6_000_000), ("b", 5_000, 1), (None, 4_000_000, 4_000_000))]
    slots = mixing._slots(spark, sources, 512, 3)
    sizes = slots.groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert sizes.sum() == 10_000_001 and len(sizes) > 20 and sizes.max() < 1_000_000
    blocks = slots.groupBy("nth", "block").agg(F.count("*").alias("n")).groupBy("nth", "n").count().collect()
    assert sorted(map(tuple, blocks)) == [(0, 2, 3_000_000), (1, 1, 1), (2, 1, 4_000_000)]
    shards = slots.groupBy("shard").count().toPandas()["count"]
    assert shards.max() == 512 and (shards < 512).sum() <= 20


def test_mixed_documents_hold_the_words_taken(spark):
    rows = [(i, " ".join(f"{i}.{n}" for n in range(10 * i)) + "\n", f"s{i % 3}") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mixed_documents(spark, docs, block_words=8)
    assert mixed.columns == docs.columns
    got = mixed.groupBy("doc_id").agg(F.sum(F.size(F.split(F.trim(F.regexp_replace("text", r"\s+", " ")), " "))).alias("n"))
    counts = {r["doc_id"]: r["taken"] for r in mixing.words_taken(spark, docs, block_words=8).collect()}
    assert {r["doc_id"]: r["n"] for r in got.collect()} == {k: v for k, v in counts.items() if v}
    assert mixing.cut_words(" a  b\nc ", [(0, 2), (2, 3)]) == " a  b\nc "
    assert mixing.cut_words(" a  b\nc ", [(0, 1), (2, 3)]) == " a  \nc "


def test_the_pipeline_runs_and_keeps_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        docs = corpus_pipeline.materialize(after, spark, "test-stage")
    assert 0.5 * before < docs.count() < before
    encoded = corpus_pipeline.run(spark, sf0001)
    assert encoded.columns == ["doc_id", "ids"] and encoded.count() > 0
    pattern = re.compile(r"\w")
    assert pattern.search(bpe.byte_bpe(bpe.tokenizer_text()).decode(np.array(encoded.first()["ids"])))
