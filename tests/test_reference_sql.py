"""Each job agrees with its reference SQL, run by DuckDB over the same tables."""

import pytest

from quarry.operators import  lookups, search
from quarry.sources import corpus
from tests.compare import duck, rows_of, same_rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keyword_lookup_matches_reference_sql_for_a_present_word(spark, data_root, scale):
    import os
    folder = os.path.join(data_root, scale)
    docs = spark.read.parquet(os.path.join(folder, "stored_documents.parquet"))
    got = rows_of(lookups.documents_by_keyword(docs, "the"))
    assert got
    ok, detail = same_rows(got, duck(folder, lookups.DOCUMENTS_BY_KEYWORD_SQL.replace("carbon", "the")))
    assert ok, detail
