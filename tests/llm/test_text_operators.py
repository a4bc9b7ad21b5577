"""Operators on single texts, against plain Python versions of what they count.

All texts are made up for these tests.
"""

import os
import random
import re
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor

from orderlake.llm import license_scan, quality_model, quality_rules, sentencepiece_codec, toxicity
from orderlake.llm.license_texts import LICENSE_NOTICES, LICENSE_PHRASES

WORDS = "the of river stone walks über Größe été 日本 a1 b2 c3 light house under moon".split()
ODD_TEXTS = [
    None, "", " \t\n\v\f\r", "one", "MIT License", "mit\nLICENSE, apache license! General Public License.", "a b c d e " * 4000,
    "x" * 50_000, "😀 \x00 end", "▁a  b   c", "same line\nsame line\n\nsame line", "mit mit license license", "# * $ % & | < >",
]


def random_texts(n, seed=3):
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randrange(0, 60))) for _ in range(n)]


def test_licence_names_are_found_at_every_place(documents):
    texts = ODD_TEXTS + random_texts(20) + ["see the MIT License and the mit license"]
    found = {row.doc_id: row for row in license_scan.license_labels(documents(texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = [
            (at, label) for label, phrase in LICENSE_PHRASES for at in range(len(words))
            if words[at : at + len(phrase.split())] == phrase.lower().split()]
        row = found[i]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((at for at, _ in places), default=None)
        assert row.last_word == max((at for at, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_a_changed_licence_notice_is_still_found(documents):
    words = LICENSE_NOTICES[1][1].split()
    changed = "intro " + " ".join([*words[:20], "indeed", *words[20:28], *words[29:]]) + " outro"
    rows = license_scan.license_labels(documents([changed, " ".join(words[:8])])).orderBy("doc_id").collect()
    assert [row.labels for row in rows] == ["mit", ""]
    assert 0.6 <= rows[0].score < 1


def test_quality_counts_match_plain_python(documents):
    texts = ODD_TEXTS + random_texts(20) + ["a b c d e f a b c d e g", "a a a a a a a"]
    for row in quality_rules.apply_rules(documents(texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        windows = defaultdict(list)
        for at in range(len(words) - 4):
            windows[tuple(words[at : at + 5])].append(at)
        repeated = {at + k for starts in windows.values() if len(starts) > 1 for at in starts for k in range(5)}
        lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0D]", line)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words, row.n_symbols) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated), len(re.findall("[#*$%&|<>]", text)))
        assert row.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (row.kept and row.base_failed)


def test_tokens_equal_the_reference_encoder_and_decode_exactly(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    reference = SentencePieceProcessor(model_file=path)
    texts = ODD_TEXTS + random_texts(20) + ["aaaa aaaaa haha hahaha", "end  ", "   x"]
    encoded = sentencepiece_codec.encode_texts(documents(texts), path)
    for row in encoded.collect():
        assert row.token_ids == reference.encode(texts[row.doc_id] or "")
        assert row.n_tokens == len(row.token_ids) and row.decodes == ("▁" not in (texts[row.doc_id] or ""))
    decoded = {row.doc_id: row.text for row in sentencepiece_codec.decode_tokens(encoded, path).collect()}
    assert decoded == {i: (text or "").replace("▁", " ") for i, text in enumerate(texts)}


@pytest.mark.parametrize("score, good, bad", [
    (quality_model.score_quality, lambda rng: " ".join(rng.choice(WORDS) for _ in range(rng.randrange(20, 80))),
     lambda rng: " ".join(rng.choice(WORDS) + "###" for _ in range(rng.randrange(20, 80)))),
    (toxicity.score_toxicity, lambda rng: " ".join([rng.choice(WORDS) for _ in range(40)] + ["grumblefish"] * 2),
     lambda rng: " ".join(rng.choice(WORDS) for _ in range(40))),
])
def test_classifiers_separate_held_out_texts(spark, documents, score, good, bad):
    rng = random.Random(5)
    texts = [good(rng) if i % 2 else bad(rng) for i in range(400)] + [None, ""]
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)] + [(99_999, 1), (5, None)], "doc_id long, label int")
    scores = {row.doc_id: row.score for row in score(documents(texts), labels).collect()}
    assert len(scores) == len(texts) and all(0 <= s <= 1 for s in scores.values())
    right = [(scores[i] >= 0.7) == bool(i % 2) for i in range(300, 400)]
    assert sum(right) >= 97
    unknown = score(documents(["one", None]), labels.where("label = 1")).collect()
    assert [row.score for row in unknown] == [0.5, 0.5]
    assert score(documents([]), labels).count() == 0


def test_words_seen_once_count_for_the_shared_distribution_only(spark, documents, monkeypatch):
    learned = []
    build = toxicity.word_beginnings
    monkeypatch.setattr(toxicity, "word_beginnings", lambda *counts: learned.append(counts) or build(*counts))
    texts = [f"river {'grumblefish' if i % 2 else 'stone'} once{i}" for i in range(40)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, label int")
    assert toxicity.score_toxicity(documents(texts), labels).count() == 40
    seen = {bytes(row.word): (row.toxic, row.ordinary) for row in learned[0][0].collect()}
    once = [word for word in seen if word.startswith(b"once")]
    assert len(once) > 10 and all(seen[word] == (0, 0) for word in once)
    assert seen[b"grumblefish"][0] > 1 and seen[b"stone"][1] > 1
