"""The order of shingles, by how common they are."""

from orderlake.llm.near_dedup import _shingle_counts


def test_shingles_of_every_document_are_counted(spark):
    sets = spark.createDataFrame([(i, [7, 1000 + i]) for i in range(40)], "doc_id long, shingles array<long>")
    counts = _shingle_counts(sets)
    assert counts.sum() == 80 and counts.max() >= 40
