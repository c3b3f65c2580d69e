"""Fixtures that build small corpora for the corpus operator tests."""

from collections.abc import Callable, Iterable

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema({"doc_id": pa.int64(), "text": pa.string()})


@pytest.fixture
def corpus(spark: SparkSession) -> Callable[[Iterable[tuple]], DataFrame]:
    """Return a factory that builds a corpus DataFrame from ``(doc_id, text)`` pairs."""

    def make_corpus(rows: Iterable[tuple]) -> DataFrame:
        table = pa.Table.from_pylist(
            [dict(zip(DOCUMENTS.names, row)) for row in rows], DOCUMENTS
        )
        return spark.createDataFrame(table).coalesce(3)

    return make_corpus
