"""The whole corpus pipeline on a small made-up corpus."""

import corpus_pipeline
from tests.llm.test_documents import prose


def test_only_good_new_and_clean_documents_are_tokenised(spark, scratch):
    texts = {k: " ".join(prose(k, 90)) for k in range(20)}
    passage = " ".join(prose(99, 30))
    texts |= {
        20: texts[3] + " more",  # a near copy
        21: texts[4],
        22: " ".join(prose(22, 60)) + " " + passage,  # holds a benchmark passage
        23: "again and again " * 60,
        24: "too short", 25: "", 26: None,
    }
    rows = [(k, text, None, "web", len(text or "")) for k, text in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.repartition(3).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in found} == set(range(20))
    # documents follow each other in the token files without a gap
    places = sorted((r.start, r.n_tokens) for r in found)
    assert [start for start, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
