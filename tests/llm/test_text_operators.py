"""Text operators against brute force and exact round trips, on small rows with odd ones among them."""

import itertools
import math
import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from sirenflow.llm import exact_dedup, language, mixing, near_dedup, neighbours, ngram_scores, pieces, placement, token_store, url_filter
from sirenflow.llm.components import connected_components

BASE = "the night crew drove along the river road and stopped at the old stone bridge before dawn " * 3
#: Made-up texts: copies, near copies, odd white space, emoji, long and empty ones.
TEXTS = [BASE, BASE, BASE.upper(), BASE + "again", BASE.replace("dawn", "noon", 1), None, None, "", " \t\n", "one", "one two", "One  two", "¡Él está aquí! 🚑🚑",
         "x" * 5000, "tab\tand\r\nline  breaks \n here ", "<|endoftext|> in a text, as text", "a b c d e f g h i j k l m n o p " * 200, "ﬁ ligature, NBSP here"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(n, text, ["en", "de", None][n % 3], ["web", "news", None, "Web"][n % 4], 7) for n, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int").repartition(3)


def test_exact_duplicates(docs):
    rows = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, keep="largest").collect()}
    for n, text in enumerate(TEXTS):
        same = [m for m, other in enumerate(TEXTS) if (other or "") == (text or "")]
        assert (rows[n].keep_id, rows[n].group_size, rows[n].kept) == (max(same), len(same), n == max(same))


def jaccard_components(size, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} or ({tuple(words)} if words else set())

    sets, least = [shingles(t) for t in TEXTS], list(range(len(TEXTS)))
    for _ in TEXTS:
        for a, b in itertools.combinations(range(len(TEXTS)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                least[a] = least[b] = min(least[a], least[b])
    return {n: (len(sets[n]), least[n]) for n in range(len(TEXTS))}


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, size, percent):
    found = near_dedup.near_duplicates(docs, shingle=size, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == jaccard_components(size, percent)


def test_lone_pairs_at_the_threshold_are_found(spark):
    #: Made-up words; 32 of the 40 runs of five words are shared, a similarity of exactly 0.8.
    rows = [(2 * n + side, " ".join([f"w{n}x{i}" for i in range(36)] + [f"end{n}x{side}x{i}" for i in range(4)])) for n in range(1000) for side in (0, 1)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle=5, percent=80)
    assert found.where("NOT kept").count() >= 995


def test_blocks_of_a_large_cluster_join_up(docs, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 20)
    found = near_dedup.near_duplicates(docs, shingle=3, percent=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == jaccard_components(3, 85)


def test_components_of_a_chain_and_a_star(spark):
    links = [(n, n + 1) for n in range(1, 40)] + [(100, n) for n in range(101, 130)] + [(100, 100)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {n: 1 for n in range(1, 41)} | {n: 100 for n in range(100, 130)}


def test_mix_meets_targets_and_deals_disjoint_ranges(spark):
    rows = [(n, "w " * (n % 50), ["a", "b", "c", None][min(n % 7, 3)]) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mix = mixing.mix_sources(docs, [3, 1, 2], share=1.5, most=2, levels=2, block=10).toPandas()
    assert len(mix) == 400 and (mix.taken <= 2 * mix["size"]).all()
    by_source = mix.groupby("source", dropna=False)
    assert (abs(by_source.taken.sum() - by_source.target.first()) <= 0.5).all()
    assert math.isclose(by_source.target.first().sum(), 1.5 * mix["size"].sum())
    assert {d.shard for draws in mix.draws for d in draws} == {0, 1, 2, 3}
    for size, draws in zip(mix["size"], mix.draws):
        words = Counter(w for d in draws for w in range(d.first_word, d.first_word + d.n_words))
        assert all(0 <= w < size and uses <= 2 for w, uses in words.items())


def test_url_rules(spark):
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "org/priv")]
    cases = {"http://a.com/x": ("com/", "allow"), "https://m.Example.com/en/1?q": ("example.com/en/", "block"), "https://www.example.com/en/": ("www.example.com/en/", "allow"),
             "http://a.com": (None, "allow"), "http://x.net/es/1": ("net/es/", "block"), "http://x.net/est": (None, "allow"), "http://notexample.com/en/": ("com/", "allow"),
             "http://a.org/private/x": ("org/priv", "block"), "no scheme.com/": (None, "allow"), None: (None, "allow"), "": (None, "allow"), "http://": (None, "allow")}
    pages = spark.createDataFrame([(url, "clash") for url in cases], "url string, host string")
    assert {r.url: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, rules).collect()} == cases


def test_token_store_round_trip(docs, spark, tmp_path):
    from tokenizers import Tokenizer

    token_store.write_tokens(docs, f"{tmp_path}/tokens")
    found = {r.doc_id: r for r in token_store.token_checksums(token_store.read_tokens(spark, f"{tmp_path}/tokens")).collect()}
    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    for n, text in enumerate(TEXTS):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert (found[n].start, found[n].n_tokens, found[n].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_planes_of_several_blocks():
    ids = np.random.default_rng(1).integers(0, 2 ** 32, 3 * token_store.BLOCK_IDS // 2).astype("<u4")
    assert (token_store.from_planes(token_store.to_planes(ids)) == ids).all()
    assert not len(token_store.from_planes(token_store.to_planes(ids[:0])))


@pytest.mark.parametrize("shared, busy, gathered", [(1_000_000, 2048, 3_000_000), (3, 20, 100), (3, 1, 3_000_000)])
def test_scores(docs, monkeypatch, shared, busy, gathered):
    monkeypatch.setattr(ngram_scores, "SHARED_WORDS", shared)
    monkeypatch.setattr(ngram_scores, "BUSY", busy)
    monkeypatch.setattr(ngram_scores, "GATHERED", gathered)
    found = {r.doc_id: r for r in ngram_scores.score_texts(docs, F.col("doc_id") % 4 != 0).collect()}
    tokens = [[*(t or "").encode().lower().split(), None] for t in TEXTS]
    seen = Counter(w for n, words in enumerate(tokens) if n % 4 for w in words)
    pairs = Counter(pair for n, words in enumerate(tokens) if n % 4 for pair in zip(words, words[1:]))
    total = sum(seen.values())

    def chance(word, before=None):
        alone = (seen[word] + 0.1) / (total + 0.1 * (len(seen) + 1))
        if before is None:
            return alone
        return (pairs[before, word] + ngram_scores.ROOT_WEIGHT * alone) / (seen[before] + ngram_scores.ROOT_WEIGHT)

    for before in seen:
        assert math.isclose(sum(chance(w, before) for w in [*seen, "unseen"]), 1, rel_tol=1e-9)
    for n, words in enumerate(tokens):
        assert math.isclose(found[n].base_score, sum(math.log10(chance(w)) for w in words), abs_tol=1e-6) and found[n].score <= 1e-9
        assert math.isclose(found[n].score, sum(math.log10(chance(w, before)) for before, w in zip([None, *words], words)), abs_tol=1e-6)
        assert (found[n].n_tokens, found[n].n_known, found[n].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), total)


def test_pairs_of_all_words_are_learned(spark):
    #: Made-up words, each twice: more than a thousand, all equally frequent.
    rows = [(n, f"w{n} v{n}") for n in range(3000)] * 2 + [(3000 + n, f"w{n} v{n + 1}") for n in range(2999)]
    scores = ngram_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 3000)
    gained = {r.doc_id: r.score - r.base_score for r in scores.collect()}
    assert all((gained[n] > 1) == (n < 3000) for n in gained)


def test_shards_are_even_and_stable():
    names = [f"s{n}" for n in range(20)]
    before, after = placement.fill_table(names), placement.fill_table(names[:-1])
    shares = np.bincount(before)
    assert shares.max() - shares.min() <= 1
    moved = (before != after) & (before != 19)
    assert moved.mean() < 0.1


def test_equal_keys_share_a_shard(spark):
    rows = spark.createDataFrame([(n % 5 or None, "old") for n in range(50)], "doc_id long, shard string")
    placed = placement.place_rows(rows, ["a", "b", "c"]).groupBy("doc_id").agg(F.count_distinct("shard").alias("n"), F.count("*").alias("rows")).collect()
    assert [(r.n, r.rows) for r in placed] == [(1, 10)] * 5


def test_neighbours_against_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(1500, 16)).astype(np.float32)
    vectors[200:260] = vectors[200]
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)] + [(2000, None), (2050, [0.0] * 16), (2100, [float("nan")] * 16), (2150, [None] * 16), (2200, [float("inf")] * 16)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0).toPandas()
    exact = vectors.astype(float)
    lengths, hits = np.sqrt((exact ** 2).sum(axis=1)), 0
    for query in range(0, 1500, 50):
        scores = exact @ exact[query] / (lengths * lengths[query])
        best = [n for n in np.lexsort((np.arange(1500), -scores.round(12))) if n != query][:5]
        mine = found[found.query_id == query].sort_values("rank")
        assert list(mine["rank"]) == [1, 2, 3, 4, 5] and np.allclose(mine.score, scores[mine.vec_id], atol=1e-12)
        hits += len(set(best) & set(mine.vec_id))
    assert hits >= 0.9 * 150 and set(found.query_id) == set(range(0, 1500, 50))
    assert list(found[found.query_id == 200].sort_values("rank").vec_id) == [201, 202, 203, 204, 205]


def test_outliers_have_neighbours_too(spark):
    #: Made-up vectors: one dense group, and opposite directions of one to three vectors that become centroids of their own.
    random = np.random.default_rng(7)
    vectors = random.normal(size=(3000, 24)) * 0.05 + np.eye(24)[0]
    for n in range(0, 3000, 20):
        vectors[n:n + 1 + n % 3] = np.eye(24)[1 + n // 20 % 23] * (1 if n % 40 else -1)
    rows = [(n, v.tolist()) for n, v in enumerate(vectors)]
    found = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=20)
    assert {r.query_id: r["count"] for r in found.groupBy("query_id").count().collect()} == {n: 20 for n in range(0, 3000, 20)}


def test_pieces_equal_the_library_and_decode_to_the_text(docs):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = pieces.decode_ids(pieces.encode_texts(docs)).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        assert row.piece_ids == (None if row.text is None else model.encode(row.text)) and row.decoded == row.text


def test_languages(spark):
    #: Made-up sentences of common words.
    english, german = "the and of with from that was for this have not they", "der die und mit von das war nicht auch sie eine wird"
    rows = [(n, " ".join((english if n % 2 else german).split()[n % 5:][:6]), "en" if n % 2 else "de") for n in range(60)]
    rows += [(100, None, "en"), (101, "", "en"), (102, "123 456 !?", "de"), (103, "with that was " * 3000, None)]
    found = {r.doc_id: r for r in language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.col("doc_id") % 3 != 1).collect()}
    assert all(found[n].lang_pred == ("en" if n % 2 else "de") and 0.5 < found[n].score <= 1 for n in range(60))
    assert [found[n].lang_pred for n in (100, 101, 102, 103)] == ["und", "und", "und", "en"]


def test_languages_of_long_texts_are_learned(spark):
    #: Made-up texts of common words; all German ones are longer than the stretch that is learned from.
    rows = [(n, "the and of with from that was for " * 5, "en") for n in range(5)] + [(n, "1 " * 15_000 + "der die und mit von das war nicht " * 1_000, "de") for n in range(5, 10)]
    rows.append((10, "und das war nicht von der", None))
    found = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), F.lit(True)).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {n: "en" if n < 5 else "de" for n in range(11)}


def test_a_word_sums_over_all_its_segmentations():
    table = pieces.PieceTable.load()
    word, n = "▁there", len("▁there")
    chances = np.random.default_rng(5).random((len(table.pieces) + 1, 2))
    numbers, expected = {p: i for i, p in enumerate(table.pieces)}, np.zeros(2)
    for cuts in itertools.product([0, 1], repeat=n - 1):
        bounds = [0, *[i + 1 for i, cut in enumerate(cuts) if cut], n]
        parts = [word[a:b] for a, b in zip(bounds, bounds[1:])]
        if all(p in numbers for p in parts):
            expected += np.prod([chances[numbers[p]] for p in parts], axis=0)
    assert np.allclose(language.WordLattice([word], table).totals(chances)[0], expected)


def test_empty_tables(docs, spark):
    none, always = docs.where("false"), F.lit(True)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [exact_dedup.exact_duplicates(none), near_dedup.near_duplicates(none), mixing.mix_sources(none, [1]), ngram_scores.score_texts(none, always),
               placement.place_rows(none, ["a"]), pieces.decode_ids(pieces.encode_texts(none)), language.identify_languages(none, always),
               neighbours.nearest_neighbours(vectors, always), url_filter.judge_urls(spark.createDataFrame([], "url string"), [])]
    assert [r.count() for r in results] == [0] * len(results)
