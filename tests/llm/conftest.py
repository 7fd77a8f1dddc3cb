import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, ROOT)

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, shard string, score string"


@pytest.fixture
def documents(spark, tmp_path):
    """Store rows (doc_id, text, lang, source) as a documents table with two
    extra columns whose names clash with results; return its folder."""
    def write(rows):
        full = [(*r, len(r[1] or ""), "x", "y") for r in rows]
        spark.createDataFrame(full, DOCUMENTS).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
        return str(tmp_path)
    return write
