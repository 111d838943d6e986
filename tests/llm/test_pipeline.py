"""The whole pipeline on a small table folder."""

import corpus_pipeline
from visitlens.llm.tables import documents


def test_copies_that_share_four_fifths_are_near_duplicates(spark, docs, sf001):
    words = [f"w{i}" for i in range(104)]
    edited = [*words[:50], "new", *words[51:75], "other", *words[76:]]
    # 90 of 110 different shingles are shared: 0.818.
    kept = corpus_pipeline.one_of_each_group(spark, docs([" ".join(words), " ".join(edited), "something else"]), sf001)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_stages_keep_the_columns_and_shrink_the_documents(spark, sf001):
    docs = first = documents(spark, sf001)
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf001).cache()
        assert kept.columns == first.columns and 0 < kept.count() <= docs.count()
        docs = kept
    final = corpus_pipeline.run(spark, sf001)
    assert final.columns == ["doc_id", "piece_ids", "n_pieces", "lossless"]
    assert final.where("not lossless").count() == 0 and final.count() > 500


def test_stages_take_odd_rows_and_columns_of_any_name(spark, docs, sf001):
    texts = [None, "", " \n ", "word " * 200_000, "same text of a few words here", "same text of a few words here"]
    odd = docs(texts).selectExpr("*", "'a' as copies", "1 as _copy", "'b' as `x.y`", "'c' as score", "2 as component_id")
    for rows in (odd, odd.limit(0)):
        for name, stage in corpus_pipeline.STAGES[:4]:
            assert stage(spark, rows, sf001).columns == odd.columns, name
            kept = stage(spark, rows, sf001).collect()
            assert all(row["copies"] == "a" and row["x.y"] == "b" for row in kept) and (kept == [] or rows is odd)
    assert {r.doc_id for r in corpus_pipeline.one_of_each_group(spark, odd, sf001).collect()} == {0, 1, 2, 3, 4}
    assert corpus_pipeline.encoded_documents(spark, odd, sf001).count() == len(texts)
