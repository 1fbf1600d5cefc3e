"""The settings with which the text operators are applied to a data folder, on small made-up tables."""

import zlib

import pytest

from sirenflow.llm import queries

WORDS = [f"w{n}" for n in range(60)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("texts"))
    near = " ".join(WORDS)  # 58 runs of three words; a changed last word leaves 57 of 59 in common, a changed middle one 55 of 61, several ones too few
    texts = [near, near, near + "x", near.replace("w30 ", "y "), near.replace("w10 ", "y ").replace("w30 ", "z ").replace("w50 ", "y "), None, "one two"]
    sources = ["b", "a", None, "c", "a", "d", "b"]
    spark.createDataFrame([(n, text, source, n) for n, (text, source) in enumerate(zip(texts, sources))], "doc_id long, text string, source string, size int").write.parquet(f"{path}/documents.parquet")
    urls = ["http://www.example.com/en/x", "http://example.com/en/x", "http://example.com/de", "https://a.net/es/1?q", "https://a.net/es", "https://A.Net/fr/", "x.com/", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").write.parquet(f"{path}/pages.parquet")
    return path


def test_the_largest_id_of_equal_texts_stays(spark, folder):
    assert {r.doc_id: r.keep_id for r in queries.exact_duplicate_documents(spark, folder).collect()} == {0: 1, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6}


def test_near_copies_share_most_runs_of_three_words(spark, folder):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in queries.near_duplicate_documents(spark, folder).collect()}
    assert found == {0: (58, 0), 1: (58, 0), 2: (58, 0), 3: (58, 0), 4: (58, 4), 5: (0, 5), 6: (1, 6)}


def test_rules_for_urls(spark, folder):
    rules = {r.page_id: (r.rule, r.verdict) for r in queries.judged_urls(spark, folder).collect()}
    assert [rules[n] for n in range(6)] == [("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), ("net/es/", "block"), (None, rules[7][1]), ("net/fr/", "block")]


def test_sources_get_their_weights(spark, folder):
    """Targets worked out source by source: shares of one and a half times all words by weight, capped at twice the source's own."""
    sizes = {"a": 120, "b": 62, "c": 60, "d": 0, None: 60}
    weights, left, targets = dict(zip(sizes, [3, 1, 2, 3, 1])), 1.5 * sum(sizes.values()), {}
    while len(targets) < len(sizes):
        open_ = [s for s in sizes if s not in targets]
        share = left / sum(weights[s] for s in open_)
        full = [s for s in open_ if weights[s] * share >= 2 * sizes[s]]
        targets |= {s: 2 * sizes[s] for s in full} if full else {s: weights[s] * share for s in open_}
        left -= sum(2 * sizes[s] for s in full)
    rows = queries.source_mix(spark, folder).collect()
    assert {r.source: r.target for r in rows} == pytest.approx(targets)
    for source, target in targets.items():
        assert sum(r.taken for r in rows if r.source == source) == pytest.approx(target, abs=1)


def test_whole_documents_are_placed(spark, folder):
    placed = queries.document_shards(spark, folder)
    assert placed.columns[:4] == ["doc_id", "text", "source", "size"] and placed.where("text IS NOT NULL").count() == 6
    assert {r.shard for r in placed.collect()} <= set(queries.SHARDS)


def test_folds_follow_the_checksum_of_the_id(spark):
    for r in spark.range(50).select("id", queries.fold("id", 10).alias("fold")).collect():
        assert r.fold == zlib.crc32(str(r.id).encode()) % 10
