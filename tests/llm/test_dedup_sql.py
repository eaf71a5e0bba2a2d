"""Deduplication compared with the SQL that states its result, also with NULL texts and repeated rows."""

from __future__ import annotations

import pytest
from conftest import data_folder, duck_views, rows, sql_rows

from lexitally.llm import exact_dedup, line_dedup


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job, sql",
    [(exact_dedup.exact_dedup, exact_dedup.EXACT_DEDUP_SQL), (line_dedup.line_dedup_digest, line_dedup.LINE_DEDUP_SQL)],
    ids=["texts", "lines"],
)
def test_same_rows_as_sql(spark, job, sql, size):
    folder = data_folder(size)
    assert rows(job(spark, folder)) == sql_rows(duck_views(folder, ["documents"]), sql)
