"""All stages of the corpus pipeline over a small table with odd rows that this test makes up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_pass_odd_rows_on(spark, tmp_path):
    draw = random.Random(8)

    def prose(n):
        return " ".join("".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n))

    item, clean = prose(40), [prose(60) for _ in range(30)]
    rows = [(i, text, "en", "ab"[i % 2], len(text)) for i, text in enumerate(clean)]
    rows += [(100, clean[0], "en", "a", 1), (101, item, "en", "b", 1), (102, None, None, None, None), (103, "", "en", "a", 0),
             (104, "", "en", "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    tables = {"documents": docs, "labels": spark.createDataFrame([(0, 1, 0)], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item)], "item_id long, text string")}
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    kept = {r.doc_id for r in result.collect()}
    assert set(docs.columns) <= set(result.columns)
    # The copy and the benchmark passage go; mixing may drop some documents, but adds no others.
    assert kept and kept <= set(range(30)) | {102, 103, 104} and not {103, 104} <= kept
