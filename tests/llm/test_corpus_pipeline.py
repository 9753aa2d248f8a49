"""All stages of the corpus pipeline on a small folder of made-up documents."""

import random

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed, n):
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghij", k=5)) for _ in range(n)]


def write(spark, root, documents, labels, benchmark):
    rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in documents]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")


def test_every_stage_takes_effect_and_clean_documents_stay(spark, vocabulary, tmp_path, monkeypatch):
    # "vileword" stands for abuse; even ids below 300 are labelled examples of it.
    abuse = lambda seed: " ".join(w for pair in zip(words(seed, 20), ["vileword"] * 20) for w in pair)
    documents = [(i, " ".join(words(i, 40)) if i % 2 else abuse(i)) for i in range(300)]
    labels = [(i, int(i % 2 == 0)) for i in range(300)]
    base, shared, item = words(1001, 200), words(1002, 50), words(1003, 30)
    documents += [
        (1000, abuse(1000)),
        (1001, " ".join(base)), (1002, " ".join(base)), (1003, " ".join(base[:100] + ["changed"] + base[101:])),
        (1004, " ".join(words(1004, 80) + shared)), (1005, " ".join(shared + words(1005, 80))),
        (1006, " ".join(words(1006, 90) + item)),
        (1007, " ".join(words(1007, 90) + [w if i % 8 else "other" for i, w in enumerate(item)])),
        (1008, None), (1010, " ".join(words(1010, 3000))),
    ]
    write(spark, tmp_path, documents, labels, [(1, " ".join(item)), (2, None)])
    kept = {}

    def watched(name, stage):
        def run(spark, docs, root):
            out = stage(spark, docs, root)
            assert out.columns == docs.columns
            kept[name] = {r.doc_id: r.text for r in out.collect()}
            return out
        return name, run

    *filters, last = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", [*(watched(*f) for f in filters), last])
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    clean = {i for i in range(300) if i % 2}
    assert set(kept["toxicity"]) == clean | set(range(1001, 1009)) | {1010}
    assert set(kept["near duplicates"]) == clean | {1001} | set(range(1004, 1009)) | {1010}
    assert set(kept["repeated passages"]) == set(kept["near duplicates"])
    texts = {i: (t or "").split() for i, t in kept["repeated passages"].items()}
    assert texts[1004] == words(1004, 80) and texts[1005] == words(1005, 80) and texts[1001] == base
    assert set(kept["benchmark leaks"]) == clean | {1001, 1004, 1005, 1008, 1010}
    assert {r.doc_id for r in pieces} == set(kept["benchmark leaks"])


def test_no_documents(spark, vocabulary, tmp_path):
    write(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
