"""The corpus pipeline, stage by stage, on small documents made up for the test."""

import corpus_pipeline

SENTENCE = "the ambulance left the station at noon and reached the clinic by the lake within nine minutes of the call "


def test_stages_keep_clean_documents(spark, tmp_path):
    rows = [(n, f"{SENTENCE} number{n} word{n * 7} thing{n * 11} place{n * 13} " * 3, "en", f"s{n % 3}", 1) for n in range(30)]
    rows += [(100, rows[0][1], "en", "s0", 1), (101, rows[1][1] + "end", "en", None, 1), (102, None, "en", "s1", 1), (103, "12 34", None, "s1", 1), rows[5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    ids = []
    for name, stage in corpus_pipeline.STAGES:
        before = docs.columns
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns[:len(before)] == before
        ids.append(sorted(r.doc_id for r in docs.select("doc_id").collect()))
    assert ids[0] == sorted([*range(30), 5, 100, 101])
    assert ids[1] == [*range(30), 101]
    assert ids[2] == [*range(30)]
    assert set(ids[3]) <= set(ids[2]) and max(map(ids[3].count, ids[3])) <= 2 and ids[4] == ids[3]
    assert docs.where("text = decoded").count() == len(ids[3])


def test_unlabelled_documents_stay(spark, tmp_path):
    docs = spark.createDataFrame([(1, SENTENCE, None), (2, "12 34", None), (3, None, None), (4, "¿Él?", None)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()) == [1, 4]


def test_texts_without_an_id_of_their_own_stay(spark, tmp_path):
    texts = [f"{SENTENCE} number{n} word{n} " for n in range(5)]
    rows = [(1, texts[0]), (1, texts[1]), (None, texts[2]), (None, texts[3]), (2, texts[4]), (None, texts[4]), (1, texts[0])]
    docs = spark.createDataFrame([(n, text, "en") for n, text in rows], "doc_id long, text string, lang string")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.drop_exact_copies):
        docs = stage(spark, docs, str(tmp_path))
    found = docs.collect()
    assert sorted(r.text for r in found) == texts and len({r.doc_id for r in found}) == 5
    assert {1, 2} < {r.doc_id for r in found} and [r.doc_id for r in found if r.text == texts[4]] == [2]


def test_columns_of_any_name_keep_their_values(spark, tmp_path):
    names = ["score", "Lang_Pred", "passes", "pass", "first_hash", "shared_id", "last_hash", "kept", "size", "taken", "column_1"]
    rows = [(n, f"{SENTENCE} number{n} word{n * 7} thing{n * 11} place{n * 13} " * 3, "en", "web", *range(n, n + len(names))) for n in range(6)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {', '.join(f'`{c}` long' for c in names)}")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).persist()
        assert docs.columns[:4 + len(names)] == ["doc_id", "text", "lang", "source", *names]
        found = {tuple(r)[:4 + len(names)] for r in docs.collect()}
        assert found and found <= set(rows), name
    assert docs.count() > 6


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_texts_that_fit_several_languages_alike_go(spark, tmp_path):
    #: Made-up texts in four languages; the last one is in a script that none of them uses.
    texts = {"en": SENTENCE, "de": "der wagen fuhr am abend durch die stadt und hielt an der alten brücke", "fr": "la voiture est partie le soir et elle a traversé toute la ville",
             "es": "el coche salió por la noche y cruzó toda la ciudad hasta el puente"}
    rows = [(10 * n + i, f"{text} {i}", lang) for n, (lang, text) in enumerate(texts.items()) for i in range(10)]
    docs = spark.createDataFrame([*rows, (90, "Ж", None), (91, SENTENCE, None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).collect()} == {r[0] for r in rows} | {91}
