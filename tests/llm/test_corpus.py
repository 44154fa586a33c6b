"""The corpus operators on small rows, against plain versions of the same definitions.

All texts are made up for the tests."""

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from helpers import plan_text
from vivarium.llm import (
    bpe, decontaminate, jaccard_join, language_id, main_text, quality, sharding, substring_dedup, toxicity, vector_search,
)
from vivarium.llm.components import _closer, connected_components
from vivarium.llm.key_filter import may_hold

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, n_words string, _block string"  # the last two clash with inner names


def corpus(seed=0):
    """Rows with copies, near copies, shared passages, nulls, empty texts and a long one."""
    rng = random.Random(seed)
    text = lambda n: " ".join(rng.choice("abcdefghij") + str(rng.randint(0, 40)) for _ in range(n))
    base, passage = text(60), text(12)
    rows = [base, base, base.upper(), base + " end", "x " + base, None, "", " \t\n", "one", "one", text(3000)]
    for _ in range(12):
        words = base.split()
        words[rng.randrange(60)] = "edit"
        rows += [" ".join(words), text(20) + "\n" + passage + "  " + text(5)]
    return [(k, t, "kept", None) for k, t in enumerate(rows)] + [(0, base, "kept", None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_match_a_plain_search(docs, nothing, monkeypatch):
    monkeypatch.setattr(substring_dedup, "BLOCK_BYTES", 2000)
    rows, window = corpus(), 7
    texts = [WORD.findall(t or "") for _, t, _, _ in rows]
    seen = {}
    for words in texts:
        for k in range(len(words) - window + 1):
            seen[tuple(words[k : k + window])] = seen.get(tuple(words[k : k + window]), 0) + 1
    expected = []
    for (doc, text, _, _), words in zip(rows, texts):
        gone = set()
        for k in range(len(words) - window + 1):
            if seen[tuple(words[k : k + window])] > 1:
                gone.update(range(k, k + window))
        left = None if text is None else [w for k, w in enumerate(words) if k not in gone]
        expected.append((doc, len(words), len(gone), left))
    got = substring_dedup.remove_repeats(docs, window=window).collect()
    assert sorted(map(str, expected)) == sorted(
        str((r.doc_id, r.n_words, r.n_removed, None if r.text is None else WORD.findall(r.text))) for r in got
    )
    assert substring_dedup.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("crowd, tile", [(32, 1000), (2, 4)])
def test_similar_documents_match_all_pairs(docs, nothing, monkeypatch, crowd, tile):
    monkeypatch.setattr(jaccard_join, "CROWD", crowd)
    monkeypatch.setattr(jaccard_join, "TILE_ROWS", tile)
    rows = [(k, d, WORD.findall((t or "").lower())) for k, (d, t, _, _) in enumerate(corpus())]
    sets = {k: {tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))} if w else set() for k, _, w in rows}
    group, links = {k: {k} for k in sets}, dict.fromkeys(sets, 0)
    for a, b in combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            if group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    expected = sorted((d, len(sets[k]), min(rows[j][1] for j in group[k]), links[k]) for k, d, _ in rows)
    got = jaccard_join.near_duplicates(docs, n=3).select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert sorted(map(tuple, got)) == expected
    assert jaccard_join.keep_one(docs, n=3).count() == len({id(group[k]) for k in sets})
    assert jaccard_join.near_duplicates(nothing).count() == 0


def test_one_frequent_shingle_does_not_group_documents(spark):
    own = [(node, 4, 1000 * node + k) for node in range(40) for k in range(9)]
    family = [(node, 4, -k) for node in range(100, 140) for k in range(1, 6)]
    entries = spark.createDataFrame(own + [(node, 4, 7) for node in range(40)] + family, "node long, matches int, token long")
    groups = dict(connected_components(jaccard_join._candidates(entries)).collect())
    assert groups == dict.fromkeys(range(100, 140), 100)


def test_documents_without_a_similar_one_stay_in_their_partition(spark):
    docs = spark.range(0, 90, 1, 3).select(
        F.col("id").alias("doc_id"), F.concat_ws(" ", F.transform(F.sequence(F.lit(1), F.lit(30)), lambda k: F.col("id") * 100 + k)).alias("text"),
        F.spark_partition_id().alias("part"),
    )
    kept = jaccard_join.keep_one(docs.union(docs.where("doc_id = 5"))).select("doc_id", (F.spark_partition_id() == F.col("part")).alias("stayed"))
    stayed = dict(kept.collect())
    assert len(stayed) == 90 and all(at for doc, at in stayed.items() if doc != 5)


def test_key_filter_passes_all_keys_and_few_others(spark):
    keys = spark.range(-500, 500).select(F.xxhash64("id").alias("key"))
    others = spark.range(1000, 3000).select(F.xxhash64("id").alias("key"))
    held = may_hold(keys)(F.col("key"))
    assert keys.where(held).count() == 1000 and others.where(held).count() < 20


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 90), (5, 5)], "a long, b long")
    assert dict(connected_components(edges).collect()) == dict.fromkeys(range(41), 0) | {100: 90, 90: 90}


def test_a_step_towards_components_shuffles_three_times(spark):
    edges = spark.createDataFrame([(k + 1, k) for k in range(40)], "a long, b long")
    assert plan_text(_closer(edges), "simple").count("Exchange") == 3


def test_benchmark_items_are_found_inside_long_texts(spark, nothing):
    rng = random.Random(1)
    text = lambda n: " ".join(str(rng.randint(0, 10**6)) for _ in range(n))
    items = [(k, text(30)) for k in range(20)] + [(20, None), (21, "too short"), (22, "")]
    texts = [text(4000) + " " + t.upper() + "\n" + text(10) for _, t in items[:10]]
    texts += [text(50), None, "", items[11][1].rsplit(" ", 3)[0], items[12][1].rsplit(" ", 15)[0]]
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], SCHEMA)
    items = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_items(docs, items)
    assert sorted((r[0], r[1]) for r in found.collect()) == [(k, k) for k in range(10)] + [(13, 11)]
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()} == {10, 11, 12, 14}
    assert decontaminate.find_items(nothing, items).count() == 0


def test_shards_are_even_and_the_permutation_turns_back(docs, nothing):
    for size in (1, 2, 5, 1000):
        there = sharding.permute(np.arange(size), size, seed=3)
        assert sorted(there) == list(range(size))
        assert (sharding.permute(there, size, seed=3, invert=True) == np.arange(size)).all()
    placed = sharding.shard_rows(docs, ["doc_id", "text"], 4).groupBy("shard").agg(F.sort_array(F.collect_list("slot")))
    slots = {r[0]: r[1] for r in placed.collect()}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert sharding.shard_rows(nothing, ["doc_id"], 4).count() == 0


def test_nearest_vectors_match_brute_force(spark, monkeypatch):
    for name, value in {"BLOCK_VALUES": 2400, "QUERY_BLOCK_VALUES": 2400, "CODE_ROWS": 64}.items():
        monkeypatch.setattr(vector_search, name, value)
    x = np.random.default_rng(0).normal(size=(400, 24))
    x[50:80] = x[50]  # ties
    odd = [(900, None), (901, [0.0] * 24), (902, [None] * 24), (903, [float("nan")] * 24), (904, [1.0]), (905, [])]
    df = spark.createDataFrame([*enumerate(x.tolist()), *odd], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_neighbours(df, df.where("vec_id % 10 = 0"), 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    hits = 0
    for q in range(0, 400, 10):
        score = (x * x[q]).sum(axis=1)
        best = [k for k in np.lexsort((np.arange(400), -score)) if k != q][:5]
        hits += len(set(best) & set(got[q]))
    assert set(got) == set(range(0, 400, 10)) and hits >= 0.95 * 200
    short = df.where("vec_id between 0 and 9").select((F.col("vec_id") + 1000).alias("vec_id"), F.slice("embedding", 1, 7).alias("embedding"))
    near = vector_search.nearest_neighbours(df.union(short), short, 20).collect()
    assert len(near) == 90 and all(r.vec_id >= 1000 for r in near)  # a query meets vectors of its own size only
    assert vector_search.nearest_neighbours(df.limit(0), df.limit(0), 5).count() == 0


def test_vector_search_holds_a_bounded_number_of_queries_at_once(spark, monkeypatch):
    def bounded(column, matrix=vector_search._matrix):
        assert len(column) <= 160, "a group holds more than a block"
        return matrix(column)

    for name, value in {"BLOCK_VALUES": 2400, "QUERY_BLOCK_VALUES": 2400, "CODE_ROWS": 64}.items():
        monkeypatch.setattr(vector_search, name, value)
    monkeypatch.setattr(vector_search, "_matrix", bounded)
    x = np.random.default_rng(1).normal(size=(400, 24))
    df = spark.createDataFrame([*enumerate(x.tolist())], "vec_id long, embedding array<double>")
    got = {}
    for r in vector_search.nearest_neighbours(df, df, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    score = x @ x.T
    np.fill_diagonal(score, -np.inf)
    best = np.argsort(-score, axis=1)[:, :5]
    assert set(got) == set(range(400)) and all(len(set(near)) == 5 for near in got.values())
    assert sum(len(set(best[q]) & set(near)) for q, near in got.items()) >= 0.95 * 2000


def test_tokens_match_the_tokenizer_library(spark, nothing):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(2)
    texts = ["", " ", "It's they're ''s !'s I'LL", "a<|endoftext|>b <|endoftext", "ΑΣ É ½ 日本語 😀", "ab" * 400, None]
    texts += ["".join(rng.choice("abcdeéß'’!.,-  \n19&Σthin") for _ in range(rng.randint(1, 60))) for _ in range(200)]
    docs = spark.createDataFrame([(k, t, "", "") for k, t in enumerate(texts)], SCHEMA)
    lexicon = bpe.build_lexicon(docs, path, words=100)
    reference = tokenizers.Tokenizer.from_file(path)
    for row in bpe.decode(bpe.encode(docs, lexicon), lexicon).collect():
        ids = reference.encode(row.text or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
    assert bpe.encode(nothing, bpe.build_lexicon(nothing, path)).count() == 0


def test_network_gradient_and_languages(spark):
    tagger = language_id.ByteTagger(["a", "b"], units=3)
    tagger.weights = {k: v.astype(np.float64) for k, v in tagger.weights.items()}
    data, target = np.random.default_rng(0).integers(0, 9, (4, 6)).astype(np.uint8), np.array([0, 1, 1, 0])
    _, slope = tagger.gradients(data, target)
    for name, weight in tagger.weights.items():
        at = np.unravel_index(np.abs(slope[name]).argmax(), weight.shape)
        weight[at] += 1e-3
        up = tagger.gradients(data, target)[0]
        weight[at] -= 2e-3
        assert (up - tagger.gradients(data, target)[0]) / 2e-3 == pytest.approx(slope[name][at], rel=0.01)
        weight[at] += 1e-3
    rng = random.Random(0)
    make = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    rows = [(k, make("abcde" if k % 2 else "vwxyz"), "odd" if k % 2 else "even") for k in range(200)]
    rows += [(200, None, "odd"), (201, "12 !", None), (202, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language_id.predict_languages(docs, language_id.fit_languages(docs.where("doc_id < 150"))).collect()
    assert all(r.lang_pred == ("odd" if r.doc_id % 2 else "even") for r in got if 150 <= r.doc_id < 200)
    assert [r.lang_pred for r in got if r.doc_id >= 200] == ["und"] * 3


def test_documents_without_any_language_label_are_kept(spark):
    rows = [(1, "A clean text.", None), (2, "Noch ein Text.", None), (3, "12 + 3", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 2]


def test_the_pipeline_leaves_a_corpus_its_own_columns(spark, tmp_path):
    rng = random.Random(6)
    words = {"en": ["stone", "river", "light", "paper"], "de": ["stein", "fluss", "licht", "papier"]}
    texts = [(lang, " ".join(rng.choice(words[lang]) + str(rng.randrange(500)) for _ in range(60))) for lang in words for _ in range(40)]
    texts.append(("en", texts[0][1] + " more"))
    own = dict.fromkeys(["score", "Lang_Pred", "n_words", "n_removed", "_letters", "letters", "_block", "_id_hash", "_text_hash"])
    rows = [(k, text, lang, *[f"{name} {k}" for name in own]) for k, (lang, text) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, " + ", ".join(f"{name} string" for name in own))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path))
    assert kept.columns == [*docs.columns, "ids", "n_tokens"]
    assert sorted(tuple(r)[:-2] for r in kept.collect()) == rows[:-1]
    assert kept.where("n_tokens >= 60").count() == 80


def test_quality_and_toxicity_on_held_out_rows(spark):
    rng = random.Random(0)
    rows = []
    for k in range(600):
        words = [rng.choice("river stone light paper market winter".split()) + str(rng.randint(0, 9)) for _ in range(40)]
        bad, toxic = k % 5 == 0, k % 7 == 0
        words = [w + "***" for w in words] if bad else words
        words[3] = "nastyword," if toxic else words[3]
        rows.append((k, " ".join(words), int(not bad), int(toxic)))
    df = spark.createDataFrame(rows, "doc_id long, text string, good int, toxic int")
    learn, odd = df.where("doc_id < 400"), spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    model = quality.fit_quality(learn, label_col="good")
    assert quality.score_quality(df, model).where("doc_id >= 400 and predicted != good").count() == 0
    chain = toxicity.fit_toxicity(learn, ["good", "toxic"])
    scored = toxicity.score_toxicity(df, chain)
    assert scored.where("doc_id >= 400 and (toxic_score >= 0.3) != (toxic = 1)").count() == 0
    assert quality.score_quality(odd, model).where("score between 0 and 1").count() == 2
    assert toxicity.score_toxicity(odd, chain).where("toxic_score < 0.3").count() == 2


def test_main_text_leaves_out_what_surrounds_the_article(spark):
    page = (
        "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><ul><li><a href='/'>Home</a></ul></nav>"
        "<article><h1>A &amp; B</h1><p>First  <b>part</b>.<br>Second\npart.<p>Third part of it.</p></article>"
        "<section class='comments'><p>I liked this.</p></section><footer>&copy; us</footer>"
    )
    df = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<"), (5, page)], "page_id long, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(df, main_text.fit_field()).collect()}
    assert got[1] == got[5] == "A & B First part. Second part. Third part of it."
    assert got[2] == got[3] == ""


def test_main_text_goes_on_after_icons_and_custom_elements():
    field = main_text.fit_field()
    for icon in (
        "<svg-icon name='x'></svg-icon>", "<title-bar></title-bar>", "<svg/>", "<svg class='a>b' width='9' />", "<SVG\nid=a\n/>",
        "<svg><title>No</title><path d='M0'/></svg>", "<select name=a><option>No</select>",
    ):
        page = (
            f"<body><nav><a href='/'>Home</a></nav>{icon}<article><h1>A title</h1><p>First part of it.</p>"
            f"<p>Second {icon} part of it.</p><p>Third part of it.</p></article><footer>&copy; us</footer>"
        )
        assert main_text.main_text(page, field) == "A title First part of it. Second part of it. Third part of it.", icon


def test_names_count_however_deep_a_page_is_nested():
    field = main_text.fit_field()
    for depth in (3, 300, 20_000):
        nested = "".join(f"<div class='x{'abcdefghij'[k % 10]}'>" for k in range(depth))
        page = f"<body>{nested}<article><h1>A title</h1><p>First part of it.</p><p>Second part of it.</p></article><footer><p>&copy; us</p></footer>"
        assert main_text.main_text(page, field) == "A title First part of it. Second part of it.", depth
