"""The whole corpus pipeline on a small folder made up for this test, with columns and rows that get in its way."""

from __future__ import annotations

import os
import tempfile

import corpus_pipeline
from tests.llm.conftest import prose


def test_pipeline_keeps_clean_documents_once(spark):
    folder = tempfile.mkdtemp(prefix="depotflow-corpus-")
    item = prose(9_000, 40)
    curse = "awful hateful vile rubbish people"  # stands for the toxic texts of this test
    rows = [(i, prose(i, 60), f"s{i % 3}", 1, i) for i in range(200)]
    rows += [(300 + i, f"{prose(300 + i, 30)} {curse}", "s0", 1, i) for i in range(60)] + [(None, f"{prose(1, 9)} {curse}", "s0", 1, 0)]
    rows += [(400, prose(5, 60), "s1", 1, 0), (401, prose(6, 60) + " more", "s1", 1, 0), (402, prose(7, 9) + " " + item, "s1", 1, 0),
             (None, prose(8, 50) + item, "s1", 1, 0), (403, "short item", "s2", 1, 0), (404, "a line\nShort  item\nanother", "s2", 1, 0),
             (405, "no short item alone", "s2", 1, 0), (406, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, `n.chars` int")
    tables = {"documents": docs,
              "labels": spark.createDataFrame([(i, 1, int(i >= 300)) for i in [*range(200), *range(300, 360)]], "doc_id long, quality int, toxic int"),
              "benchmark": spark.createDataFrame([(1, item), (2, "Short item"), (3, None), (4, " ")], "item_id long, text string")}
    for name, table in tables.items():
        table.write.parquet(os.path.join(folder, f"{name}.parquet"))

    kept = docs
    for (name, stage), columns in zip(corpus_pipeline.STAGES[:-1], [docs.columns] * 4):
        kept = stage(spark, kept, folder)
        assert kept.columns == columns
        kept = spark.createDataFrame(kept.collect(), docs.schema)
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {*range(200), 405, 406}
    assert kept.count() == len(ids)

    result = corpus_pipeline.run(spark, folder)
    assert result.columns == [*docs.columns, "copies_taken"]
    assert {r.doc_id for r in result.collect()} <= ids - {406} and result.count() > 50
