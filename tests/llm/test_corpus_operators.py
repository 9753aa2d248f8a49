"""Corpus operators against brute-force versions, round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

import collections
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from weft.llm import decontamination, neighbours, queries
from weft.llm.cells import near_cells
from weft.llm.decontamination import common_subsequence, find_leaks
from weft.llm.language_id import fit_languages
from weft.llm.main_text import extract_main_text, main_text
from weft.llm.near_duplicates import near_duplicate_classes
from weft.llm.neighbours import nearest_neighbours
from weft.llm.packing import fillings, pack_documents, reduce_by_dominance
from weft.llm.repeated_passages import remove_repeated_passages
from weft.llm.token_files import document_lengths
from weft.llm.tokens import ColumnTokenizer

DOC = "doc_id long, text string, part int, row string, node long"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, short, empty and null texts, repeated rows, null ids, odd column names."""
    base, shared = words(1, 200), words(2, 50)
    near = base[:100] + ["changed"] + base[101:]
    texts = [(1, " ".join(base)), (2, " ".join(near)), (3, " ".join(base).upper()), (4, " ".join(words(3, 60) + shared)),
             (5, "\n".join(shared + words(4, 60))), (6, "a b"), (7, "A  b"), (8, ""), (9, None), (10, " \t "),
             (11, " ".join(words(5, 20_000))), (4, " ".join(words(3, 60) + shared)), (None, "no id")]
    return spark.createDataFrame([(i, t, 1, "x", 7) for i, t in texts], DOC).cache()


def test_near_duplicates_join_into_classes(docs):
    rows = near_duplicate_classes(docs).collect()
    assert len(rows) == 13
    found = {r.doc_id: r.component_id for r in rows}
    assert found == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 6, 8: 8, 9: 9, 10: 10, 11: 11, None: None}
    assert {r.doc_id: r.n_shingles for r in rows}[6] == 1
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_repeated_passages_go_as_in_brute_force(docs):
    split = [(r.doc_id, (r.text or "").encode().split()) for r in docs.collect()]
    seen = collections.Counter(tuple(w[i:i + 35]) for _, w in split for i in range(len(w) - 34))
    want = collections.Counter()
    for doc_id, w in split:
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i:i + 35])] > 1:
                gone.update(range(i, i + 35))
        want[doc_id, len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()] += 1
    left = remove_repeated_passages(docs)
    assert left.columns == ["n_words", "n_removed", *docs.columns]
    got = collections.Counter((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in left.collect())
    assert got == want and sum(k[2] for k in got) > 0
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_tokens_equal_those_of_the_tokenizers_library(vocabulary):
    texts = ["", None, "  a  b\n\nc \t x's don't", "é é  é", "a　 b\x1c  c", "日本 語 😀!", "12 3a\r\n", "end ", "x" * 3000]
    ids, first = ColumnTokenizer(vocabulary).encode(pa.array(texts))
    library = Tokenizer.from_file(vocabulary)
    for i, text in enumerate(texts):
        assert ids[first[i]:first[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_packing_holds_every_token_once(docs, vocabulary):
    rows = pack_documents(docs, vocabulary).collect()
    library = Tokenizer.from_file(vocabulary)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    filled = collections.defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        ids = np.array(library.encode(text[r.doc_id], add_special_tokens=False).ids + [2], "<u4")[r.start:r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 1024
    assert len(filled) <= -(-sum(filled.values()) // 1024) + 1
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def fewest_sequences(lengths, capacity):
    """The true optimum: fewest sequences, then least in the last one, for every subset of the pieces."""
    best = {0: (1, 0)} if lengths else {0: (0, 0)}
    for subset in range(1, 1 << len(lengths)):
        options = []
        for i, length in enumerate(lengths):
            if subset >> i & 1:
                n, used = best[subset ^ 1 << i]
                options.append((n, used + length) if used + length <= capacity else (n + 1, length))
        best[subset] = min(options)
    return best[(1 << len(lengths)) - 1][0]


@pytest.mark.parametrize("seed", range(60))
def test_dominance_keeps_a_best_packing_and_all_pieces(seed):
    draw = random.Random(seed)
    lengths = [draw.randint(1, 14) for _ in range(9)]
    count = [lengths.count(i) for i in range(15)]
    used = collections.Counter()
    for times, held in fillings(count, 14):
        assert sum(held) <= 14
        for length in held:
            used[length] += times
    assert [used[i] for i in range(15)] == count
    left = list(count)
    fixed = sum(times for times, _ in reduce_by_dominance(left, 14))
    rest = [i for i, n in enumerate(left) for _ in range(n)]
    assert fixed + fewest_sequences(rest, 14) == fewest_sequences(lengths, 14)


def test_documents_in_token_files_are_found_across_blocks(spark, tmp_path):
    ids = np.array([5, 6, 9, 9, 1, 2, 3, 4, 5, 6, 7, 9, 8], "<u2")
    (tmp_path / "a.bin").write_bytes(ids.tobytes())
    (tmp_path / "empty.bin").write_bytes(b"")
    files = spark.createDataFrame([(f"{tmp_path}/a.bin",), (f"{tmp_path}/a.bin",), (f"{tmp_path}/empty.bin",), (None,)], "path string")
    rows = sorted(document_lengths(files, 9, block_bytes=6).drop("path").collect())
    assert [tuple(r) for r in rows] == [(0, 0, 2, True), (1, 3, 0, True), (2, 4, 7, True), (3, 12, 1, False)]


def test_main_text_leaves_out_what_is_not_the_article(spark):
    page = """<html><body><header>Site</header><div id="menu"><a href=x>Home</a></div><div class="content"><h1>Title</h1>
        <p>One <b>bo</b>ld &lt;x&gt; text,<br>with some length to it.<p>Short.</div><div class="comments"><p>Nice post!</p></div>
        <form>Sign up</form><div class="cookie-notice">Cookies</div><script>var a="<p>"</script><footer>(c)</footer>"""
    assert main_text(page) == "Title One bold <x> text, with some length to it. Short."
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "text long, html string")
    assert [len(r.text) for r in extract_main_text(pages).collect()] == [55, 0, 0, 0]


@pytest.mark.parametrize("wrapper", ['div class="content has-sidebar"', 'div id="no-sidebar"', 'form action="/page"'])
@pytest.mark.parametrize("inner", ["article", "main", "section"])
def test_main_text_in_elements_that_look_like_something_else(wrapper, inner):
    prose = "Some sentences of an article, long enough to be one. " * 5
    page = f"""<body><div class="menu"><a href=x>Home</a></div><{wrapper}><{inner}><p>{prose}</p><p>{prose}</p></{inner}>
        <div class="sidebar"><p>Beside it.</p></div><ol class="comments"><li><article class="comment-body"><p>Nice!</p></article></ol>
        </{wrapper.split()[0]}><form>Sign up</form></body>"""
    assert main_text(page) == " ".join((prose * 2).split())


PROSE = "Some sentences of an article, long enough to be one. " * 5


@pytest.mark.parametrize("page,want", [
    (f'<article><p>{PROSE}</p><h2 id="side-effects">Side effects</h2><p>None.</p><section id="related-work"><p>Much.</p></section>'
     '<div id="related-posts"><p>Next story</p></div><div id="comments">Nice!</div></article>', f"{PROSE}Side effects None. Much."),
    (f'<article class="flex hidden md:block"><p>{PROSE}</p><div title="a hidden gem">Gem.</div><div hidden>Gone.</div>'
     '<p style="color: red; display: none">Gone.</p><p aria-hidden="true">Gone.</article>', f"{PROSE}Gem."),
    (f'<div class="page"><h1>Title</h1><p class="lead">Lead.</p><div class="body"><p>{PROSE}</p><p>{PROSE}</p></div>'
     '<p><a href="x">More stories</a></p></div>', f"Title Lead. {PROSE}{PROSE}"),
    (f'<div><h1>Title</h1><article>{f"<p>{PROSE}</p>" * 4}</article><p>Read next</p></div>', f"Title {PROSE * 4}"),
], ids=["ids", "hidden", "no-article", "title-outside"])
def test_main_text_keeps_all_of_the_article(page, want):
    assert main_text(f"<body><nav><a href=x>Home</a></nav>{page}<footer>(c)</footer></body>") == " ".join(want.split())


def test_leaks_are_found_exact_and_reworded(spark):
    item = words(7, 30)
    changed = [w if i % 8 else "other" for i, w in enumerate(item)]
    texts = [(1, words(8, 300) + item + words(9, 300)), (2, words(10, 90) + changed), (3, words(11, 500)), (4, item[:10] + words(12, 90))]
    docs = spark.createDataFrame([(i, " ".join(w).upper()) for i, w in texts] + [(5, None), (6, ""), (None, " ".join(item))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "too short"), (4, "")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(docs, benchmark).collect()} == {(1, 1), (2, 1)}
    assert find_leaks(docs, benchmark.limit(0)).count() == 0 and find_leaks(docs.limit(0), benchmark).count() == 0


def test_leaks_are_found_however_many_documents_hold_them(spark):
    item = words(20, 30)
    docs = []
    for i in range(3000):
        text = words(1000 + i, 90)
        if i % 3 == 0:
            changed = [f"other{i}" if (j + i) % 6 == 0 else w for j, w in enumerate(item)]
            text[i % 50:i % 50] = changed if i % 2 else item
        docs.append((i, " ".join(text)))
    found = find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                       spark.createDataFrame([(1, " ".join(item)), (2, " ".join(words(21, 30)))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 1) for i in range(0, 3000, 3)}


def test_leaks_of_long_and_short_items(spark):
    item, short = words(30, 1000), ["To", "be", "or", "not"]
    changed = [w if i % 6 else "other" for i, w in enumerate(item)]
    texts = [(1, words(31, 77) + item + words(32, 50)), (2, words(33, 10) + changed), (3, item[:450] + words(34, 600)),
             (4, words(35, 40) + short + words(36, 9)), (5, ["to", "be", "not", "or"]), (6, ["to", "be"]), (7, ["or", "not"])]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in texts], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, "To be, or not?"), (3, "to be or not")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.n_words, r.n_common) for r in find_leaks(docs, benchmark).collect()}
    assert set(found) == {(1, 1), (2, 1), (4, 2), (4, 3)}
    assert found[1, 1] == (1000, 1000) and found[4, 2] == (4, 4)


def test_texts_are_read_as_often_for_many_blocks_of_items_as_for_one(spark, monkeypatch):
    items = [words(100 + i, 20) for i in range(30)]
    docs = [(i, " ".join(words(200 + i, 70) + items[i] + words(300 + i, 70))) for i in range(30)] + [(99, " ".join(words(400, 300)))]
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    texts = spark.createDataFrame(docs, "doc_id long, text string").mapInArrow(counted, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")
    found = {}
    for size in (256, 8):
        monkeypatch.setattr(decontamination, "BLOCK_ITEMS", size)
        before = read.value
        found[size] = {(r.doc_id, r.item_id) for r in find_leaks(texts, benchmark).collect()}, read.value - before
    assert found[8] == found[256] == ({(i, i) for i in range(30)}, 2 * len(docs))


def test_common_subsequence_equals_the_table_method():
    draw = np.random.default_rng(1)
    for _ in range(30):
        a, b = draw.integers(0, 5, 20), draw.integers(0, 5, 15)
        table = np.zeros((21, 16), int)
        for i in range(20):
            for j in range(15):
                table[i + 1, j + 1] = table[i, j] + 1 if a[i] == b[j] else max(table[i, j + 1], table[i + 1, j])
        assert common_subsequence(a, b) == table[20, 15]


def test_nearest_neighbours_reach_the_recall_of_brute_force(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16)).astype(np.float32)
    vectors[400:500] = vectors[400]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0]), (None, [1.0] * 16)]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>")
    found = collections.defaultdict(list)
    for r in nearest_neighbours(rows, lambda i: i % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 600, 20):
        scores = vectors.astype(float) @ vectors[query].astype(float)
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(600), -scores))[:20]) & set(found[query]))
    assert set(found) == set(range(0, 600, 20)) and hits >= 0.9 * 600
    assert nearest_neighbours(rows.limit(0), lambda i: i % 20 == 0).count() == 0


@pytest.mark.parametrize("distinct", [1, 5, 20])
def test_nearest_neighbours_among_few_distinct_vectors(spark, distinct):
    vectors = np.random.default_rng(5).normal(size=(distinct, 8))[np.arange(120) % distinct]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = collections.defaultdict(list)
    for r in nearest_neighbours(rows, lambda i: i % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    scores = np.einsum("ij,kj->ik", vectors, vectors).round(9)
    for query in range(0, 120, 20):
        order = np.lexsort((np.arange(120), -scores[query]))
        assert found[query] == order[order != query][:20].tolist()


def test_queries_are_searched_in_blocks(spark, monkeypatch):
    sizes = spark.sparkContext.accumulator(0)
    search_shard = neighbours._search_shard

    def counted(found, beam):
        search = search_shard(found, beam)

        def run(key, nodes, queries):
            sizes.add(int(len(queries) > 60))
            return search(key, nodes, queries)

        return run

    vectors = np.random.default_rng(6).normal(size=(200, 8))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    whole = nearest_neighbours(rows, lambda i: i >= 0).collect()
    monkeypatch.setattr(neighbours, "_search_shard", counted)
    assert sorted(nearest_neighbours(rows, lambda i: i >= 0, block_queries=25).collect()) == sorted(whole)
    assert sizes.value == 0 and len(whole) == 4000


def test_queries_visit_few_of_many_shards(spark):
    draw = np.random.default_rng(7)
    groups = draw.normal(size=(40, 16)) * 4
    vectors = groups[draw.integers(0, 40, 6000)] + draw.normal(size=(6000, 16))
    vectors[:2000] = groups[0] + draw.normal(size=(2000, 16))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    nodes = rows.selectExpr("vec_id node", "embedding vector")
    dealt, visits = near_cells(nodes, nodes.where("node % 20 = 0").withColumnRenamed("node", "query"), 20, 200)
    sizes = [r["count"] for r in dealt.groupBy("shard").count().collect()]
    assert sum(sizes) == 6000 and len(sizes) >= 30 and max(sizes) <= 300
    assert visits.count() <= 300 * len(sizes) / 3 and visits.select("query").distinct().count() == 300
    found = collections.defaultdict(list)
    for r in nearest_neighbours(rows, lambda i: i % 20 == 0, shard_nodes=200).collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 6000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        hits += len(set(np.argsort(-scores)[:20]) & set(found[query]))
    assert hits >= 0.95 * 6000


def test_alike_vectors_are_dealt_into_shards_that_are_all_searched(spark):
    near = np.ones((900, 4))
    near[:, 0] += np.arange(900) * 1e-15
    nodes = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(near)], "node long, vector array<double>").dropDuplicates(["vector"])
    dealt, visits = near_cells(nodes, nodes.where("node < 9").withColumnRenamed("node", "query"), 5, 50)
    assert dealt.count() == nodes.count() and dealt.groupBy("shard").count().agg(F.max("count")).first()[0] <= 100
    assert near_cells(nodes.limit(0), nodes.limit(0).withColumnRenamed("node", "query"), 5, 50)[1].count() == 0


def test_languages_of_unknown_texts(spark):
    model = fit_languages(spark.createDataFrame([("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("x", None)], "text string, lang string"))
    rows = model.predict(spark.createDataFrame([("and the",), ("und die",), (None,), ("12 !",), ("",)], "text string")).collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "und", "und", "und"]
    assert fit_languages(spark.createDataFrame([], "text string, lang string")).languages == []


def test_all_runs_of_all_languages_count_in_parts_as_at_once(spark):
    alphabet = [chr(c) for c in range(0x4E00, 0x9000)]
    draw = random.Random(1)
    large = [("".join(draw.choices(alphabet, k=20_000)), "large") for _ in range(30)]
    examples = spark.createDataFrame([*large, ("the cat and the dog", "en"), ("der Hund und die Katze", "de")], "text string, lang string")
    texts = spark.createDataFrame([("and the",), ("und die",), (large[0][0][:50],), (None,)], "text string")
    whole, parts = (fit_languages(examples, part_contexts=n) for n in (1 << 30, 1 << 17))
    assert whole.counts.count() > 400_000 and len(whole.cuts) == 2 and len(parts.cuts) > 2
    found = [sorted((r.text or "", r.lang_pred, round(r.score, 6)) for r in m.predict(texts).collect()) for m in (whole, parts)]
    assert found[0] == found[1] and [r[1] for r in found[0]] == ["und", "en", "de", "large"]


@pytest.mark.parametrize("job,label,least", [
    (queries.document_quality, "quality", 0.97), (queries.document_toxicity, "toxic", 0.93), (queries.document_languages, None, 0.97)],
    ids=["quality", "toxicity", "language"])
def test_held_out_accuracy(spark, data_root, job, label, least):
    root = os.path.join(data_root, "sf0.01")
    scored = job(spark, root).where("held_out")
    if label:
        truth = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col(label).alias("truth"))
        right = scored.join(truth, "doc_id").select((F.col("truth") == F.col("predicted")).cast("double"))
    else:
        truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
        right = scored.join(truth, "doc_id").select((F.col("lang") == F.col("lang_pred")).cast("double"))
    assert right.agg(F.avg(right.columns[0])).first()[0] >= least
