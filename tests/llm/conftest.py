import pytest

from pyspark.sql import types as T


@pytest.fixture
def documents(spark):
    """Builds a documents table from texts, or from (text, source) pairs."""
    schema = T.StructType([
        T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()), T.StructField("n_chars", T.LongType()),
        # Extra columns whose names the operators use inside.
        T.StructField("label", T.StringType()), T.StructField("size", T.StringType()), T.StructField("words", T.StringType())])

    def build(texts):
        rows = []
        for i, item in enumerate(texts):
            text, source = item if isinstance(item, tuple) else (item, "s")
            rows.append((i, text, None, source, None, "x", "y", None))
        return spark.createDataFrame(rows, schema).repartition(3)

    return build
