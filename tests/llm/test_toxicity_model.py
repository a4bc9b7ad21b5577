"""The letter models against a plain computation, and words without spaces around them."""

import math
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import toxicity
from orderlake.llm.textbytes import SliceHasher, mix

# Counts made up for this test: word, toxic and ordinary occurrences.  The last was seen once, so neither class counts it.
WORDS = [(b"grobble", 9, 0), (b"grobs", 4, 1), (b"green", 0, 30), (b"gr", 1, 2), (b"a", 20, 400), (b"and", 8, 90), (b"grub", 0, 0)]


def plain_ratio(word):
    """log P(word | toxic) - log P(word | ordinary), letter by letter, until neither class knows the beginning."""
    spelled = [(*[w[:i] for i in range(len(w) + 1)], w + b"$") for w, _, _ in WORDS]
    types = Counter(b for s in spelled for b in s)
    total = 0.0
    counts = [Counter(), Counter()]
    for s, (_, *seen) in zip(spelled, WORDS):
        for beginning in s:
            for side in (0, 1):
                counts[side][beginning] += seen[side]
    path = [word[:i] for i in range(len(word) + 1)] + [word + b"$"]
    for parent, child in zip(path, path[1:]):
        share = types[child] / types[parent] if types[child] else 1.0
        logs = []
        for own in counts:
            kinds = sum(own[b] > 0 for b in types if b and own[b] and (b[:-1] == parent))
            logs.append(math.log((max(own[child] - 0.75, 0) + 0.75 * kinds * share) / own[parent] if own[parent] else share))
        if not counts[0][child] and not counts[1][child]:
            return total + min(logs[0] - logs[1], 0)
        total += logs[0] - logs[1]
    return total


def test_models_equal_a_plain_computation(spark):
    words = spark.createDataFrame(WORDS, "word binary, toxic long, ordinary long").repartition(3)
    model = toxicity.letter_models(toxicity.word_beginnings(words).where("toxic + ordinary > 0").toArrow())
    asked = [w for w, _, _ in WORDS] + [b"grobber", b"grant", b"x", b"an", b"andy"]
    data = np.frombuffer(b"".join(asked), np.uint8)
    ends = np.cumsum([len(w) for w in asked])
    got = toxicity._word_ratios(model, data, ends - [len(w) for w in asked], ends)
    assert np.allclose(got, [plain_ratio(w) for w in asked])


def test_pieces_cover_every_letter():
    text = "ab  é" + "x" * 100 + " 日本語文grobble中 “quoted”—dash " + "д" * 40
    data = np.frombuffer(text.encode(), np.uint8)
    starts, ends, first = toxicity.find_pieces(data, np.array([0, len(data)]))
    pieces = [bytes(data[s:e]).decode() for s, e in zip(starts, ends)]
    assert {"ab", "日本語文", "本語文", "文", "grobble", "中", "quoted", "dash"} <= set(pieces) and first.tolist() == [0, len(pieces)]
    covered = np.zeros(len(data), bool)
    for s, e in zip(starts, ends):
        assert 0 < e - s <= toxicity.MAX_WORD_BYTES
        covered[s:e] = True
    left = bytes(data[~covered]).decode()
    assert not any(c.isalnum() for c in left)


def test_toxic_words_are_found_without_spaces(spark, documents):
    # "grobble" and 毒毒言 stand for toxic words in these made-up texts.
    plain = ["the cat sat on a mat and ate", "今日は天気がいいですね散歩に行きましょう", "a dog ran to the old green house"]
    bad = [p[: i % 15] + (" grobble " if i % 2 else "毒毒言") + p[i % 15 :] for i, p in enumerate(plain * 20)]
    texts = plain * 40 + bad + ["今日は天気がいいですね散歩grobble", "今日は天気がいいですね毒毒言散歩に", "今日は天気がいいですね散歩に", "x" * 90 + " cat", None, ""]
    labels = spark.createDataFrame([(i, int(i >= 120)) for i in range(180)], "doc_id long, label int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(documents(texts), labels).where(F.col("doc_id") >= 180).collect()}
    assert scores[180] > 0.7 and scores[181] > 0.7
    assert max(scores[i] for i in (182, 183, 184, 185)) < 0.5


def test_words_of_all_labelled_documents_are_counted(spark, monkeypatch):
    # Made-up texts, many more than a bounded sample would hold.
    learned, build = [], toxicity.word_beginnings
    monkeypatch.setattr(toxicity, "word_beginnings", lambda words: learned.append(words) or build(words))
    ids = spark.range(30_000).withColumnRenamed("id", "doc_id")
    toxic = F.col("doc_id") % 1000 == 0
    docs = ids.withColumn("text", F.when(toxic, "river grobble").otherwise("river stone"))
    scores = toxicity.score_toxicity(docs, ids.withColumn("label", toxic.cast("int")))
    assert scores.where((F.col("score") > 0.5) != toxic).count() == 0
    counted = {bytes(row.word): row.toxic + row.ordinary for row in learned[0].collect()}
    assert counted[b"river"] == ids.where(F.pmod(F.xxhash64("doc_id", F.lit("curve")), F.lit(4)) != 0).count() > 20_000


def test_labels_come_to_the_texts(spark, monkeypatch):
    # Each made-up text names the partition that it is read in.
    learned, count = [], toxicity.count_words
    monkeypatch.setattr(toxicity, "count_words", lambda texts: learned.append(texts) or count(texts))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        docs = spark.range(0, 8000, 1, 5).select(F.col("id").alias("doc_id"), F.concat(F.lit("part "), F.spark_partition_id()).alias("text"))
        toxicity.score_toxicity(docs, docs.select("doc_id", (F.col("doc_id") % 9 == 0).cast("int").alias("label")).where("doc_id % 3 <> 1"))
        stayed = F.col("text") == F.concat(F.lit("part "), F.spark_partition_id())
        rows = learned[0].select(stayed.cast("int").alias("stayed")).agg(F.count("stayed").alias("n"), F.sum("stayed").alias("stayed")).first()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert rows.n > 3500 and rows.stayed > 0.99 * rows.n


def test_labels_equal_a_join_by_id_when_places_are_shared(spark, monkeypatch):
    # Repeated and missing ids on both sides, and ids with two labels.
    docs = spark.createDataFrame([(i % 900 if i % 50 else None, f"t{i}") for i in range(1000)], "doc_id long, text string").repartition(3)
    labels = spark.createDataFrame([(i % 500 if i % 40 else None, int(i % 7 == 0)) for i in range(600)], "doc_id long, label int")
    expected = sorted(map(tuple, docs.join(labels, "doc_id").select("text", "label").collect()))
    for bits in (1, 4, 20):
        monkeypatch.setattr(toxicity, "LABEL_MAP_BITS", bits)
        assert sorted(map(tuple, toxicity.labelled_texts(docs, labels).collect())) == expected
