"""CSV deliveries read back as written."""

from __future__ import annotations

import tempfile
from ledgerlens.schema import DATE, KEY, SEQ, statements_schema
from ledgerlens.sources.statements import read_statements_csv, write_statements_csv


def test_statement_texts_survive_csv(spark):
    texts = [None, "", " ", "nan", "CO", "co ", 'a "quoted", one', "NULL"]
    schema = statements_schema(["P_2", "D_63", "B_30"])
    rows = [("k", "2017-03-01", i, None if i % 2 else 0.5, t, None if i % 3 else i) for i, t in enumerate(texts)]
    path = tempfile.mkdtemp(prefix="csv-test-") + "/statements"
    write_statements_csv(spark.createDataFrame(rows, schema), path)
    back = read_statements_csv(spark, path, schema).orderBy(SEQ).select(KEY, DATE, SEQ, "P_2", "D_63", "B_30")
    assert [tuple(r) for r in back.collect()] == rows
