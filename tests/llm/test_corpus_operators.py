"""Operators that compare documents with each other, against brute-force versions.

All texts and pages are made up for these tests.
"""

import base64
import hashlib
import random
import re

import numpy as np
import pytest

from orderlake.llm import exact_dedup, near_dedup, page_text, source_mixing, warc
from orderlake.llm.components import connected_components


def test_equal_texts_keep_the_longest_then_the_first(documents):
    texts = ["a b", "ab", "a  b", "other", None, "", " \n", "x" * 300 + "1", "x" * 300 + "2", "x" * 300 + " 1", "a  b"]
    rows = {row.doc_id: row for row in exact_dedup.mark_duplicates(documents(texts)).collect()}
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append(i)
    for solid, members in groups.items():
        keep = min(members, key=lambda i: (-len(texts[i] or ""), i))
        for i in members:
            assert (rows[i].keep_id, rows[i].group_size, rows[i].kept) == (keep, len(members), keep == i)
            assert rows[i].text_sha256 == hashlib.sha256(solid.encode()).hexdigest()
    left = exact_dedup.drop_duplicates(documents(texts))
    assert {row.doc_id for row in left.collect()} == {i for i, row in rows.items() if row.kept}
    assert left.columns == documents(texts).columns
    assert exact_dedup.mark_duplicates(documents([])).count() == 0


def test_texts_are_cleaned_in_one_scan_for_all_marks(documents, capsys):
    exact_dedup.mark_duplicates(documents(["a b", "ab", "c"])).explain()
    assert "replace(" not in capsys.readouterr().out


def test_equal_texts_of_rows_without_ids_and_of_repeated_ids(spark):
    rows = [(None, "a b"), (1, "ab"), (2, None), (2, " \n"), (3, "c"), (3, "c"), (4, "d"), (None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.mark_duplicates(docs).collect()]
    expected = [(None, None, 2, True), (1, 1, 2, True), (2, 2, 2, True), (2, 2, 2, True), (3, 3, 2, True), (3, 3, 2, True), (4, 4, 1, True), (None, None, 1, True)]
    assert sorted(marks, key=str) == sorted(expected, key=str)
    assert sorted(map(tuple, exact_dedup.drop_duplicates(docs).collect()), key=str) == sorted(rows, key=str)


def brute_components(sets, percent):
    component = list(range(len(sets)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(sets):
            for j in range(i):
                if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and component[i] != component[j]:
                    component[i] = component[j] = min(component[i], component[j])
                    changed = True
    return component


@pytest.mark.parametrize("size, percent", [(3, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(documents, size, percent):
    rng = random.Random(8)
    texts = [None, "", "one", "One", "one two", "ONE two\n"]
    for _ in range(12):
        base = [f"w{rng.randrange(5000)}" for _ in range(rng.randrange(60, 200))]
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = f"n{rng.randrange(10**6)}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    rows = {row.doc_id: row for row in near_dedup.near_duplicates(
        documents(texts), shingle_words=size, min_percent=percent).collect()}
    assert [rows[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [rows[i].component_id for i in range(len(texts))] == brute_components(sets, percent)


def test_near_copies_are_found_in_a_large_group_with_a_common_passage(documents):
    """All texts share 79 % of their words, which is below the limit; each has one partner above it."""
    passage = " ".join(f"p{i}" for i in range(176))
    texts = []
    for pair in range(6000):
        own = [f"{pair}x{i}" for i in range(24)]
        texts += [" ".join([passage, *own]), " ".join([passage, *own[:8], *(f"{pair}y{i}" for i in range(16))])]
    rows = near_dedup.near_duplicates(documents(texts), shingle_words=1, min_percent=80).collect()
    assert [row.doc_id for row in rows if row.component_id != row.doc_id // 2 * 2] == []


def test_components_of_chains_stars_and_loops(spark):
    links = [(i, i + 1) for i in range(100, 130)] + [(5, i) for i in range(6, 20)] + [(40, 41), (41, 42), (42, 40), (7, 7), (50, 50)]
    rows = connected_components(spark.createDataFrame(links, "node long, other long")).collect()
    assert len(rows) == len({row.node for row in rows})
    assert {row.node: row.component for row in rows} == {
        **{i: 100 for i in range(100, 131)}, **{i: 5 for i in range(5, 20)}, 40: 40, 41: 40, 42: 40}


def test_apportionment_follows_the_highest_quotients():
    rng = np.random.default_rng(2)
    for _ in range(50):
        weights, seats = rng.integers(0, 50, rng.integers(1, 9)).astype(float), int(rng.integers(0, 40))
        own = np.zeros(len(weights), int)
        for _ in range(seats if weights.sum() else 0):
            own[np.argmax(weights / (2 * own + 1))] += 1
        assert source_mixing.apportion(weights, seats).tolist() == own.tolist()


def test_mix_reaches_targets_and_is_repeatable(documents):
    rng = random.Random(4)
    texts = [("w " * rng.randrange(0, 400), rng.choice(["a", "b", "b", "b", "c", None])) for _ in range(300)] + [(None, "empty")]
    rows = sorted(source_mixing.mix_sources(documents(texts)).collect())
    assert rows == sorted(source_mixing.mix_sources(documents(texts).repartition(7)).collect())
    assert len(rows) == len(texts)
    taken, targets, sizes = {}, {}, {}
    for row in rows:
        text, source = texts[row.doc_id]
        assert row.size == len((text or "").split()) and 0 <= row.taken <= 2 * row.size
        taken[source] = taken.get(source, 0) + row.taken
        sizes[source] = sizes.get(source, 0) + row.size
        targets[source] = row.target
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(abs(taken[s] - targets[s]) <= 32 and targets[s] <= 2 * sizes[s] for s in taken)
    mixed = source_mixing.repeat_documents(documents(texts), source_mixing.mix_sources(documents(texts)))
    assert mixed.columns == documents(texts).columns
    assert mixed.selectExpr("sum(size(split(trim(text), ' ')))").first()[0] == pytest.approx(sum(taken.values()), rel=0.05)


def test_small_sources_reach_their_targets_beside_large_ones(documents, monkeypatch):
    monkeypatch.setattr(source_mixing, "WORDS_PER_SHARD", 2000)
    texts = [("w " * 300, "large")] * 700 + [("w " * (3 + i % 9), "small") for i in range(900)]
    for source, target, taken in source_mixing.mix_sources(documents(texts)).selectExpr(
            "size < 100 AS small", "target", "taken").groupBy("small").agg({"target": "max", "taken": "sum"}).collect():
        assert abs(taken - target) <= max(16, 0.01 * target)


def test_archive_round_trip(spark, tmp_path):
    pages = ["<p>a</p>", None, "", "<p>a</p>", "x WARC/1.0\r\nWARC-Type: y\r\n\r\n WARC/1.0\r\n", "é\r\n\r\n" * 40, "<p>a</p>"]
    frame = spark.createDataFrame([(i, "u\r\nv" if i else None, html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    path = str(tmp_path / "archive")
    warc.write_archive(warc.record_chunks(frame, chunk_bytes=7), path)
    chunks = warc.read_archive(spark, path)
    assert chunks.groupBy("page_id").count().where("count > 1").count() == 3
    for row in warc.archive_index(warc.check_payloads(chunks)).collect():
        payload = (pages[int(row.page_id)] or "").encode()
        first = min(i for i, html in enumerate(pages) if (html or "").encode() == payload)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (("response", None) if first == int(row.page_id) else ("revisit", str(first)))


def test_main_text_of_pages(spark):
    pages = [
        None, "", "no markup", "<nav><a>x</a></nav>",
        "<body><nav><ul><li><a href='/'>Home</a></ul></nav><article><h1>Fish &amp; chips</h1><p>A <b>long</b>\n\tday at the sea with friends."
        "<p>It ended well.</article><div class='comments'><p>I liked this text about fish very much</p></div><footer>&copy; us</footer>",
    ]
    frame = spark.createDataFrame([(i, "u", html) for i, html in enumerate(pages)], "page_id long, url string, html string")
    texts = {row.page_id: (row.text, row.n_chars) for row in page_text.extract_text(frame).collect()}
    wanted = "Fish & chips\nA long day at the sea with friends.\nIt ended well."
    assert texts[4] == (wanted, len(wanted))
    assert texts[0] == texts[1] == texts[3] == ("", 0)


def test_page_probabilities_equal_full_enumeration():
    model = page_text.PageModel.train(page_text.LABELLED_PAGES)
    page = page_text.parse_page("<div><p>Some words that are long enough to count</p><ul><li>x<li><a>y</a></ul></div>")
    n, weights = len(page.parents), {}
    own, follows = model.potentials(page)
    follows[0] = model.other_kind
    for state in range(1 << n):
        main = [state >> i & 1 for i in range(n)]
        weight = 1.0
        for i, parent in enumerate(page.parents):
            share = follows[i][main[parent] if parent >= 0 else 0]
            weight *= (share if main[i] else 1 - share) * np.exp(own[i] * main[i])
        weights[state] = weight
    odds = model.main_log_odds(page)
    for i in range(n):
        yes = sum(w for state, w in weights.items() if state >> i & 1)
        assert odds[i] == pytest.approx(np.log(yes / (sum(weights.values()) - yes)))


def test_pages_without_rows_and_with_clashing_columns(spark, tmp_path):
    schema = "page_id long, url string, html string, payload string, chunk string, refers_to string, text string"
    for i, rows in enumerate([[], [(1, None, "<p>x</p>", "a", "b", "c", "d")]]):
        frame = spark.createDataFrame(rows, schema)
        warc.write_archive(warc.record_chunks(frame), str(tmp_path / str(i)))
        records = warc.archive_index(warc.check_payloads(warc.read_archive(spark, str(tmp_path / str(i))))).collect()
        assert [(r.page_id, r.payload_bytes, r.refers_to) for r in records] == [("1", 8, None)] * len(rows)
        assert page_text.extract_text(frame).count() == len(rows)
