"""Licence scanning: notices inserted in other text are found, and other text is left alone."""

from __future__ import annotations

import re

from clientele.llm import licenses
from clientele.llm.common import table


def test_given_documents(spark, data_dir):
    family = {"CC BY-NC": "CC-BY-NC", "GNU General": "GPL", "Apache": "Apache-2.0", "MIT License": "MIT",
              "All rights reserved": "unknown"}
    want = set()
    for r in table(spark, data_dir, "documents").select("doc_id", "text").collect():
        for i, line in enumerate(r.text.split("\n")):
            want |= {(r.doc_id, i, f) for key, f in family.items() if re.search(rf"\b{key}\b", line)}
    got = {(r.doc_id, r.paragraph, r.family) for r in licenses.license_job(spark, data_dir).collect()}
    assert want and got == want


def test_notices_unknown_licences_and_odd_rows(spark, data_dir):
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = licenses.train(docs)
    texts = [(i, f"some words\n\n{notice}", family) for i, (family, notice) in enumerate(
        (f, n) for f, all_of in licenses.NOTICES.items() for n in all_of)]
    odd = [(100, None), (101, ""), (102, "\n\n"), (None, "Released under the MIT License."), (103, "x " * 300_000),
           (104, "Licensed under the Wobbly Public License, version 9."), (105, "The license plate of the car was new.")]
    frame = spark.createDataFrame([t[:2] for t in texts] + odd + odd[3:4], "doc_id long, text string")
    rows = licenses.find_licenses(frame, model).collect()
    got = {r.doc_id: (r.paragraph, r.family) for r in rows}
    assert {i: got.get(i) for i, _, _ in texts} == {i: (2, family) for i, _, family in texts}
    assert got[None] == (0, "MIT") and sum(r.doc_id is None for r in rows) == 2
    assert not {100, 101, 102, 103} & set(got)
    assert got.get(104, (0, "unknown"))[1] == "unknown" == got.get(105, (0, "unknown"))[1]
    assert licenses.find_licenses(frame.limit(0), model).count() == 0


def test_other_text_counts_every_paragraph(spark):
    # Made-up paragraphs: 3,000 different ones share a word pair with a notice, 3,000 share none.
    rows = [(i, f"number{i} came under the bridge\nnumber{i} stayed\nReleased under the MIT License.") for i in range(3000)]
    docs = spark.createDataFrame([*rows, rows[0], (None, None)], "doc_id long, text string")
    got = {tuple(r.grams): r.n for r in licenses.other_text(docs, licenses.notices(spark)).collect()}
    assert got == {("under the",): 3000, (): 3000}
