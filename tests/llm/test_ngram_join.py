"""The n-gram join against a comparison of all pairs."""

import random

import numpy as np
import pytest

from orderlake.llm import ngram_join


def grams(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(len(words) - size, 0) + 1)} if words else set()


def plain_components(sets, percent):
    component = list(range(len(sets)))

    def top(i):
        while component[i] != i:
            i = component[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            shared = len(a & sets[j])
            if shared and 100 * shared >= percent * (len(a) + len(sets[j]) - shared):
                low, high = sorted((top(i), top(j)))
                component[high] = low
    return [top(i) for i in range(len(sets))]


def varied(chance, words, edits, vocabulary):
    words = list(words)
    for _ in range(edits):
        words[chance.randrange(len(words))] = chance.choice(vocabulary)
    return " ".join(words)


@pytest.mark.parametrize("size, percent, fragments", [(5, 80, 8), (3, 85, 1), (1, 50, 3)])
def test_equals_a_comparison_of_all_pairs(spark, documents, monkeypatch, size, percent, fragments):
    # Made-up words: groups whose members lie around the limit, a passage that many share, copies and odd texts.
    monkeypatch.setattr(ngram_join, "FRAGMENTS", fragments)
    chance = random.Random(size)
    vocabulary = [f"v{i}" for i in range(3000)]
    base, passage = chance.choices(vocabulary, k=90), " ".join(chance.choices(vocabulary, k=60))
    texts = [varied(chance, base, chance.randrange(5), vocabulary) for _ in range(120)]
    texts += [passage + " " + " ".join(chance.choices(vocabulary, k=chance.randrange(12, 60))) for _ in range(80)]
    for _ in range(40):
        words = chance.choices(vocabulary, k=chance.randrange(1, 40))
        texts += [" ".join(words), varied(chance, words, 1, vocabulary)]
    texts += [None, "", " \n\t", "one", "ONE", "one two", "One  Two", "a b c d", "a b c", "é É", "é é", base and " ".join(base)] + texts[:3] * 4
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.similar_documents(documents(texts), gram_words=size, min_percent=percent).collect()}
    sets = [grams(text, size) for text in texts]
    assert got == {i: (len(s), c) for i, (s, c) in enumerate(zip(sets, plain_components(sets, percent)))}


def test_common_grams_are_dealt_to_several_tasks_without_loss(spark, documents, monkeypatch):
    text = " ".join(f"w{i}" for i in range(40))
    texts = [f"{text} x{i}" for i in range(200)]
    plain = sorted(map(tuple, ngram_join.similar_documents(documents(texts)).collect()))
    assert {row[2] for row in plain} == {0}
    monkeypatch.setattr(ngram_join, "HOT_SLOTS", 0.01)
    assert sorted(map(tuple, ngram_join.similar_documents(documents(texts)).collect())) == plain


def test_repeated_rows_do_not_count_an_overlap_twice(spark, documents):
    # Made-up words: two texts share half of their n-grams, the rarer half, and each row is stored three times.
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{words('w', 40)} {words(side, 15)}" for side in "xy"] + [f"{words(side, 15)} {words(f'z{side}{n}_', 40)}" for side in "xy" for n in range(5)]
    docs = documents(texts)
    rows = ngram_join.similar_documents(docs.union(docs).union(docs)).collect()
    assert sorted((row.doc_id, row.component_id) for row in rows) == sorted([(i, i) for i in range(len(texts))] * 3)


def test_empty_table(spark, documents):
    assert ngram_join.similar_documents(documents(["x"]).limit(0)).collect() == []


def test_sets_of_unlike_texts_do_not_move(spark, documents, monkeypatch):
    # Made-up words: each two texts share half of their n-grams, the rarer half.
    compared, similar = [], ngram_join.similar_pairs
    monkeypatch.setattr(ngram_join, "similar_pairs", lambda pairs, *rest: compared.append(pairs.count()) or similar(pairs, *rest))
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{words(f'w{i}_', 104)} {words(side, 100)}" for i in range(20) for side in "xy"]
    texts += [f"{words(f'c{i}_', 200)} {end}" for i in range(5) for end in ("one", "two")]
    rows = ngram_join.similar_documents(documents(texts)).collect()
    assert sorted((row.doc_id, row.component_id) for row in rows) == [(i, i if i < 40 else i - i % 2) for i in range(50)]
    assert sum(compared) == 5


@pytest.mark.parametrize("percent, left_out", [(20, False), (50, True), (80, True)])
def test_sketches_keep_every_similar_pair(spark, percent, left_out):
    chance = np.random.default_rng(percent)
    grams = chance.integers(0, 1 << 63, 3000).astype(np.uint64)
    sets = [np.sort(chance.choice(grams[:size], size - size * cut // 100, replace=False)) for size in (3, 70, 140, 600, 1100, 3000) for cut in (0, 4, 8, 12, 40)]
    first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    sketches = ngram_join._sketches(np.concatenate(sets), first).to_pylist()
    stored = spark.createDataFrame([(i, len(s), sketch) for i, (s, sketch) in enumerate(zip(sets, sketches))], "set_id long, size int, sketch array<long>")
    pairs = [(a, b) for a in range(len(sets)) for b in range(a)]
    kept = set(map(tuple, ngram_join.possible_pairs(spark.createDataFrame(pairs, "a long, b long"), stored, percent).collect()))
    shared = {(a, b): len(np.intersect1d(sets[a], sets[b])) for a, b in pairs}
    alike = {(a, b) for a, b in pairs if 100 * shared[a, b] >= percent * (len(sets[a]) + len(sets[b]) - shared[a, b])}
    assert alike and alike <= kept and (len(kept) < len(pairs)) == left_out


def test_grams_are_kept_while_a_set_can_be_similar_by_them(spark):
    chance, percent = random.Random(4), 80
    rows = []
    for gram in range(300):
        for member in range(chance.randrange(1, 6)):
            size = chance.randrange(20, 40)
            # Every third set comes from two tasks.
            rows += [(gram, 0, 10 * gram + member, size, chance.randrange(-(-size * percent // 100), size + 1))] * (1 + (member % 3 == 2))
    left = {(gram, member): (size, n) for gram, _, member, size, n in rows}
    partners = {key: [o for o, (size, n) in left.items() if o[0] == key[0] and o != key
                      and (100 + percent) * min(n, left[key][1]) >= percent * (size + left[key][0])] for key in left}
    kept = ngram_join.matching_grams(spark.createDataFrame(rows, "gram long, share int, set_id long, size int, left int"), percent).collect()
    found = {(row.gram, row.set_id): row.crowded for row in kept}
    assert {key for key in left if partners[key]} <= set(found)
    # Of two sets that only meet too late in one of them, at most one row is left.
    pairs = [[key for key in left if key[0] == gram] for gram in range(300)]
    apart = [keys for keys in pairs if len(keys) == 2 and not partners[keys[0]]]
    assert len(apart) > 5 and all(sum(key in found for key in keys) < 2 for keys in apart)
    assert all(found[key] for key, others in partners.items() if len(others) > 1)


def test_a_gram_of_two_sets_is_compared_once(spark, documents, monkeypatch):
    # Made-up words: the texts of a pair share half of their n-grams.
    later, between = [], ngram_join.pairs_between_components
    monkeypatch.setattr(ngram_join, "pairs_between_components", lambda placed, *rest: later.append(placed.count()) or between(placed, *rest))
    words = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{words(f'p{i}_', 50)} {words(f'{side}{i}_', 50)}" for i in range(10) for side in "xy"]
    assert all(row.doc_id == row.component_id for row in ngram_join.similar_documents(documents(texts)).collect())
    assert later == [0]


def test_rows_without_ids_or_texts_and_repeated_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    rows = [(None, text), (None, None), (3, text), (3, "other words"), (5, text + " end"), (6, None), (7, "")]
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(None, 26, 3), (None, 0, None), (3, 26, 3), (3, 1, 3), (5, 27, 3), (6, 0, 6), (7, 0, 7)], key=str)
