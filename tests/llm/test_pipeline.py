"""The corpus stages on a small table with odd rows and columns of unlucky names."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, unfit_id long, leaking_id string, copy_id long, kept_text string, removed_here int, document string"


def test_stages(spark, tmp_path):
    r = random.Random(8)
    words = lambda n: " ".join("".join(r.choice("aeioulmnrst") for _ in range(r.randint(3, 8))) for _ in range(n))
    exam, shared = words(40), "Follow us everywhere"
    # Made up: clean and bad texts, copies, a benchmark passage, a line of many sites, nulls and an empty text.
    texts = [f"{words(80)}\n{shared}" if i % 2 else words(80) for i in range(60)]
    bad = [" ".join(["spam", "scam", *words(3).split()] * 12) + " " + words(9) for _ in range(60)]
    texts += bad + [texts[1], texts[2] + " end", f"{words(30)} {exam} {words(30)}", None, ""]
    rows = [(i, t, "en", f"site{i}", None, 1, "x", i, "x", 1, "x") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 60), 0) for i in range(120) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, exam), (2, None)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    docs, kept = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == COLUMNS.replace(",", "").split()[::2], name
        kept.append({row.doc_id: row.text for row in docs.collect()})
    fit, unshared, single, clean = kept
    assert set(range(60)) <= set(fit) and not set(range(60, 120)) & set(fit)
    assert set(unshared) == set(fit) and sum(shared in text for text in unshared.values()) == 1
    assert set(unshared) - set(single) >= {120, 121} and set(range(60)) <= set(single)
    assert set(single) - set(clean) == {122}
    assert {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(clean)
