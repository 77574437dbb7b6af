"""Corpus operators against plain Python versions, on many short random texts full of odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.llm import contamination, language_model, private_data, quality, secrets

SPACE = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts(parts, count, size, seed):
    pick = random.Random(seed)
    made = ["".join(pick.choice(parts) for _ in range(pick.randint(0, size))) for _ in range(count)]
    return [None, "", *made]


def _docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)


def _digest(spans):
    return hashlib.sha256(",".join(f"{k}:{a}:{b}" for k, a, b in spans).encode()).hexdigest()


def test_private_data_equals_plain_patterns(spark):
    """Made-up fragments of addresses and numbers; the card number is a public test number."""
    parts = ["a.b", "@", "x-1.org", ".", "..", " ", "1", "25", "256", "10.0.0.255", "+", "(212) ", "555-0100", "4111 1111 1111 1111", "-", "é", "\n", "%"]
    texts = _texts(parts, 3000, 14, 1)

    def plain(text):
        digits = lambda t: re.sub("[^0-9]", "", t)
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        ips = re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
        found += [("ip", *m.span()) for m in ips if all(int(p) <= 255 for p in m[0].split("."))]
        cards = re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
        found += [("card", *m.span()) for m in cards if 16 <= len(digits(m[0])) <= 19 and private_data.luhn(digits(m[0]))]
        phones = re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
        return found + [("phone", *m.span()) for m in phones if 8 <= len(digits(m[0])) <= 15]

    field = private_data.fit(private_data.loose_examples(1), passes=2)
    for row in private_data.find_private_data(_docs(spark, texts), field).collect():
        expected = plain(texts[row.doc_id] or "")
        assert row.base_sha256 == _digest(expected), texts[row.doc_id]
        kinds = Counter(k for k, *_ in expected)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(kinds[k] for k in private_data.KINDS)


def test_secrets_equal_plain_patterns(spark):
    """Made-up fragments of credentials."""
    parts = ["Password", "token", "API_KEY", "apikey", "=", ":", '"', " ", "'", "abc", "x9/+", "AKIA", "Q7" * 8, "Z", "3f" * 6, "0", "é", "\n", "secret", "\t"]
    texts = _texts(parts, 3000, 14, 2)

    def plain(text):
        assign = re.finditer(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
        found = [(m.start(), 0, m.end(), "assign") for m in assign if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        return [(kind, start, end) for start, _, end, kind in sorted(found)]

    for row in secrets.find_secrets(_docs(spark, texts)).collect():
        expected = plain(texts[row.doc_id] or "")
        assert row.base_sha256 == _digest(expected), texts[row.doc_id]
        kinds = Counter(k for k, *_ in expected)
        assert (row.n_assign, row.n_access, row.n_hex) == (kinds["assign"], kinds["access"], kinds["hex"])


def test_word_counts_score_equals_plain_version(spark):
    texts = _texts(["one ", "Two", " two", "\n", "three ", "é ", "rare1", "\t", " "], 200, 30, 3)
    texts += ["only here"]
    rows = language_model.score_texts(_docs(spark, texts), F.col("doc_id") % 5 == 1, passes=1).collect()
    tokens = [[*WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 5 != 1 for w in own)
    total = sum(counts.values())
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        score = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id % 5 == 1, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(score) and math.isfinite(r.score)


def test_quality_counts_equal_plain_version(spark):
    texts = _texts(["a ", "b ", "a b c d e f g h ", "\n", "#", "é*", "same line\n", "\t", "x|y "], 1500, 40, 4)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = _docs(spark, texts).withColumn("lang", F.lit("en"))
    for r in quality.judge_quality(docs, labels).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        lines = [line for line in text.split("\n") if line.strip(SPACE)]
        symbols = sum(c in "#*$%&|<>" for c in text)
        expected = (len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words)) and r.kept != r.base_failed


def test_benchmark_passages_equal_all_alignments(spark):
    """Made-up items whose words are changed, dropped or repeated in the texts."""
    pick = random.Random(6)
    items = [[f"w{pick.randrange(400)}" for _ in range(size)] for size in (7, 8, 10, 13, 14, 20, 40)]
    texts = []
    for _ in range(400):
        own = [w for w in pick.choice(items) if pick.random() > 0.02]
        own = [f"v{pick.randrange(99)}" if pick.random() < 0.15 else w for w in own]
        texts.append([*(f"u{pick.randrange(99)}" for _ in range(pick.randrange(9))), *own[pick.randrange(4) :], "end"])

    def contains(text, item):
        stretch = min(len(item), contamination.STRETCH)
        if len(item) < contamination.LEAST_WORDS or len(text) < contamination.LEAST_WORDS:
            return False
        for shift in range(-len(item), len(text)):
            equal = [0 <= i + shift < len(text) and text[i + shift] == w for i, w in enumerate(item)]
            if any(sum(equal[i : i + stretch]) >= contamination.AGREE * stretch for i in range(len(item) - stretch + 1)):
                return True
        return False

    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = contamination.benchmark_overlaps(_docs(spark, [" ".join(t) for t in texts]), benchmark).collect()
    expected = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items) if contains(text, item)}
    assert {(r.doc_id, r.item_id) for r in found} == expected and len(found) == len(expected) > 100


def test_long_texts_with_thousands_of_secrets(spark):
    """Made-up hashes and settings, so many that their places are counted in several runs."""
    parts = [f"{i * 7919:032x}" if i % 3 else f"é token={i:07d}" for i in range(3001)]
    text = "\n".join(parts)
    (row,) = secrets.find_secrets(_docs(spark, [text]), more=()).collect()
    found, at = [], 0
    for i, part in enumerate(parts):
        found.append(("hex", at, at + 32) if i % 3 else ("assign", at + 2, at + len(part)))
        at += len(part) + 1
    assert row.base_sha256 == _digest(found) and row.n_assign + row.n_hex == len(parts)
    (masked,) = secrets.mask_secrets(_docs(spark, [text]), mask="*").collect()
    assert masked.text == "\n".join("*" if i % 3 else "é *" for i in range(len(parts)))


def test_masks_cover_overlapping_secrets_once(spark):
    """Made-up key material."""
    texts = ["a password=-----BEGIN PRIVATE KEY----- b", "token=abcdef" + "0" * 24, "plain", None, ""]
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(_docs(spark, texts), mask="*").collect()}
    assert masked == {0: "a * b", 1: "*", 2: "plain", 3: None, 4: ""}


def test_text_with_thousands_of_copies_of_a_passage(spark):
    items = spark.createDataFrame([(i, " ".join(f"w{i}x{k}" for k in range(20))) for i in range(3)], "item_id long, text string")
    text = " ".join(" ".join(f"w{i % 2}x{k}" for k in range(20)) for i in range(2000))
    found = contamination.benchmark_overlaps(_docs(spark, ["no passage here at all, none of these words", text]), items).collect()
    assert {(r.doc_id, r.item_id, r.agreeing) for r in found} == {(1, 0, 13), (1, 1, 13)}
