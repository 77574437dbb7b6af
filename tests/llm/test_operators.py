"""Each corpus operator against a plain Python version, on small made-up rows with odd ones among them."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import math
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ridelake.llm import archives, contamination, language_model, packing, private_data, quality, secrets, shards, similar, token_files

SCHEMA = "doc_id long, text string, lang string, row string, shard string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: prose, near copies, repeats, secrets, personal data, blanks and nulls."""
    pick = random.Random(4)
    words = ["".join(pick.choice("abcdeghilmnorstu") for _ in range(pick.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(pick.choice(words) for _ in range(n))
    base = prose(120)
    texts = [prose(pick.randint(25, 200)) for _ in range(30)]
    texts += [base, base, base.replace(base.split()[60], "changed"), base + " two more", base.upper()]
    texts += [f"{prose(20)} token = \"{'3f' * 20}\" {prose(9)}", f"{prose(8)} AKIA{'Q7' * 10} password: hunter22 {prose(5)}"]
    texts += [f"{prose(9)} é a.b@mail.example.org, 10.0.0.255 and +1 (212) 555-0100 or 4111 1111 1111 1111 {prose(4)}"]
    texts += [None, "", " \n\t", "one", "One two three", "same line\n" * 40, prose(6000), "a  b\r\n\n c   d　e <|endoftext|>"]
    made = [(i, t, ("en", "de", None)[i % 3], "x", "y") for i, t in enumerate(texts)]
    return [*made, made[0], (None, base, "en", "x", "y"), (None, None, None, None, None), (3, prose(30), "en", "x", "y")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


def _groups_by_all_pairs(rows):
    sets = []
    for _, text, *_ in rows:
        w = WORD.findall((text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                group = [group[a] if g == group[b] else g for g in group]
    least = lambda g: min((r[0] for r, h in zip(rows, group, strict=True) if h == g and r[0] is not None), default=None)
    return _sorted((r[0], len(s), least(g)) for r, s, g in zip(rows, sets, group, strict=True))


def test_similar_groups_equal_all_pairs(docs, rows, empty):
    assert _sorted(similar.similar_groups(docs).collect()) == _groups_by_all_pairs(rows)
    assert similar.similar_groups(empty).count() == 0


def test_similar_groups_with_large_groups_of_one_minimum(docs, rows, monkeypatch):
    """The same groups when all that share a minimum hash count as a large group."""
    monkeypatch.setattr(similar, "LARGE_GROUP", 2)
    assert _sorted(similar.similar_groups(docs).collect()) == _groups_by_all_pairs(rows)


def test_similar_groups_near_the_limit(spark):
    """Made-up texts that overlap by just enough, or just too little, to link."""
    texts = []
    for n in (*range(8, 60, 3), 100, 250, 600):
        words = [f"w{n}x{i}" for i in range(2 * n)]
        limit = (n - 4) // 7
        starts = (0, limit, 2 * limit + 1, 3 * limit + 1)
        texts += [" ".join(words[at : at + n]) for at in starts]
    rows = list(enumerate(texts))
    found = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert _sorted(found.collect()) == _groups_by_all_pairs(rows)


def test_shards_are_near_equal_and_gapless(docs, rows, empty):
    placed = shards.balanced_shards(docs, 4).collect()
    assert _sorted((r.doc_id, r.text) for r in placed) == _sorted((r[0], r[1]) for r in rows)
    sizes = {s: sum(len((r.text or "").encode()) + 1 for r in placed if r.shard == s) for s in range(4)}
    longest = max(len((r[1] or "").encode()) + 1 for r in rows)
    assert max(sizes.values()) - sum(sizes.values()) / 4 <= longest
    for s in range(4):
        slots = sorted(r.slot for r in placed if r.shard == s)
        assert slots == list(range(len(slots)))
    assert shards.balanced_shards(empty, 4).count() == 0


def test_secrets_and_masks(docs, rows, empty):
    found = secrets.find_secrets(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found if r.doc_id is not None}
    text = {r[0]: r[1] for r in rows}
    assert (by_id[35].n_assign, by_id[35].n_hex, by_id[36].n_assign, by_id[36].n_access) == (1, 1, 1, 1)
    for kind, start, end in (s.split(":") for s in by_id[36].spans.split(",")):
        assert text[36][int(start) : int(end)].startswith({"access": "AKIA", "assign": "password"}[kind])
    masked = {r.doc_id: r.text for r in secrets.mask_secrets(docs).collect()}
    assert "hunter22" not in masked[36] and masked[36].count("[SECRET]") == 2 and masked[1] == text[1]
    assert secrets.find_secrets(empty).count() == 0


def test_trigram_queries():
    assert secrets.trigram_query("AKIA[A-Z]+") == [[frozenset({"aki", "kia"})]]
    assert secrets.trigram_query("(abcd|xyz)?[0-9]+") == []
    assert secrets.trigram_query("[0-9a-f]{24,}") == []


def test_quality_counts_and_cutoffs(spark, docs, empty):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(30)] + [(None, None, None)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r for r in quality.judge_quality(docs, labels).collect()}
    assert got[43].n_dup_lines == 39 and got[43].n_repeat_words == got[43].n_words == 80 and not got[43].kept
    assert got[1].kept and not got[41].kept
    assert quality.judge_quality(empty, labels).count() == 0
    assert quality.chance_at_most(0, 10, 0.5) == pytest.approx(2**-10)
    assert quality.chance_at_most(10, 10, 0.3) == pytest.approx(1)


def test_quality_cutoffs_reject_junk_that_passes_the_fixed_rules(spark):
    """Made-up texts: plain words, the same with symbols between them, and a language of very long words."""
    pick = random.Random(7)
    words = lambda n: ["".join(pick.choice("adeilnorst") for _ in range(pick.randint(3, 8))) for _ in range(n)]
    good = [(" ".join(words(30)), lang, 1) for lang, n in (("en", 600), ("es", 30)) for _ in range(n)]
    long = [(" ".join("".join(words(6)) for _ in range(30)), "th", 1) for _ in range(3)]
    junk = [(" ## ".join(words(30)), lang, quality) for lang in ("en", "es") for quality in (0, None)]
    rows = [(i, *row) for i, row in enumerate(good + long + junk)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")

    def verdicts(docs):
        judged = quality.judge_quality(docs, docs.select("doc_id", "quality")).collect()
        assert not any(r.base_failed for r in judged)
        return {r.doc_id for r in judged if not r.kept}

    bad = {i for i, text, *_ in rows if "#" in text}
    assert verdicts(labelled) == bad
    # A small table: too few labels in each language, enough in all together.
    assert verdicts(labelled.where("doc_id >= 300")) == bad
    # Too few labels for any proof.
    assert verdicts(labelled.where("doc_id >= 400")) == set()


def test_quality_keeps_good_texts_of_a_language_that_fails_its_own_proof(spark):
    """Made-up texts: many plain ones, and a language in which a few good texts are full of symbols."""
    plain = " ".join(f"word{i % 40}" for i in range(60))
    rows = [(f"{i} {plain}", "en") for i in range(4000)] + [(f"{i} {plain}", "xx") for i in range(436)]
    rows += [(f"{i} {plain.replace(' ', ' ## ')}", "xx") for i in range(4)]
    docs = spark.createDataFrame([(i, *row, 1) for i, row in enumerate(rows)], "doc_id long, text string, lang string, quality int")
    docs = docs.withColumn("text", F.regexp_replace("text", "word", "w"))
    judged = quality.judge_quality(docs, docs.select("doc_id", "quality"))
    assert judged.where("kept = base_failed").count() == 0


def test_quality_cutoffs_stop_at_the_first_unproven():
    none = [0] * len(quality.CUTOFFS)
    assert quality.proven_cutoffs(none, 298, 0.05) == []
    assert quality.proven_cutoffs(none, 299, 0.05) == list(quality.CUTOFFS)
    assert quality.proven_cutoffs([0, 0, 9, *none[3:]], 500, 0.05) == list(quality.CUTOFFS[:2])


def test_benchmark_passages_survive_substitutions(spark, docs, rows, empty):
    words = rows[5][1].split()[:20]
    edited = [*words[:9], "other", *words[10:]]
    items = spark.createDataFrame([(7, " ".join(edited).title() + "."), (8, "of no text here at all, and never will it be so"), (9, None)], "item_id long, text string")
    got = contamination.benchmark_overlaps(docs, items).collect()
    assert [(r.doc_id, r.item_id) for r in got] == [(5, 7)] and got[0].doc_word == got[0].item_word
    assert contamination.benchmark_overlaps(empty, items).count() == 0


@pytest.mark.parametrize("size", range(8, 21))
def test_seeds_fit_every_accepted_substitution(size):
    stretch = min(size, contamination.STRETCH)
    seeds = contamination.SEEDS if size >= contamination.STRETCH else contamination.SHORT_SEEDS
    places = [{i + k for k, bit in enumerate(seed) if bit == "1"} for seed in seeds for i in range(size - len(seed) + 1)]
    most = stretch - math.ceil(contamination.AGREE * stretch)
    for start in range(size - stretch + 1):
        outside = set(range(size)) - set(range(start, start + stretch))
        for changed in itertools.combinations(range(start, start + stretch), most):
            assert any(place.isdisjoint(outside.union(changed)) for place in places)


def test_benchmark_passages_with_any_accepted_substitution_are_found(spark):
    """Made-up items of 8 and 15 words; each text replaces two or three words of one."""
    texts, items = [], []
    for item, (size, changes) in enumerate([(8, 2), (15, 3)]):
        words = [f"w{item}x{i}" for i in range(size)]
        items.append((item, " ".join(words)))
        for changed in itertools.combinations(range(size), changes):
            texts.append((len(texts), " ".join("other" if i in changed else w for i, w in enumerate(words))))
    fourth = [f"w{i}" for i in range(40)]
    items.append((2, " ".join(fourth)))
    texts.append((len(texts), " ".join("other" if i % 4 == 3 else w for i, w in enumerate(fourth))))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.benchmark_overlaps(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    assert sorted(r.doc_id for r in found) == list(range(28 + 455 + 1))


def test_private_data_spans(docs, rows, empty):
    field = private_data.fit(private_data.loose_examples(2), passes=4)
    got = {r.doc_id: r for r in private_data.find_private_data(docs, field).collect()}
    assert (got[37].n_email, got[37].n_ip, got[37].n_card, got[37].n_phone) == (1, 1, 1, 1)
    assert got[38].base_sha256 == hashlib.sha256(b"").hexdigest() and got[1].spans == ""
    assert private_data.find_private_data(empty, field).count() == 0


def test_field_learns_loose_spellings():
    field = private_data.fit(private_data.loose_examples(4))
    held = [(t, s) for t, s in private_data.loose_examples(5) if s and s[0][0] == "phone"]
    found = private_data._decoded(field, [t for t, _ in held])
    assert sum(a == b for a, (_, b) in zip(found, held, strict=True)) > 0.9 * len(held)


def test_stretches_hold_whole_words():
    """A made-up address with a long name, and text without any space."""
    text = f"{'far away ' * 20}{'n' * 90}.lee (at) mail.example.org {'after ' * 30}"
    ((start, end),) = private_data.windows(text)
    assert f"{'n' * 90}.lee (at) mail.example.org" in text[start:end] and text[start - 1] == " " and end < len(text)
    assert private_data.windows("x" * 500 + "@" + "y" * 500) == [(0, 1001)]
    assert private_data.windows("no such sign") == []


def test_archives_round_trip(spark, scratch):
    pages = [(3, "http://a/ b", "é" * 50), (1, None, "é" * 50), (2, "u", None), (5, "u", ""), (None, "u", "x"), (4, "u", "z" * 1000)]
    folder = f"file://{scratch}/warc"
    files = archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    chunks = archives.read_chunks(files, folder, chunk_bytes=64).collect()
    last = {r.record_id: r for r in chunks if r.last}
    assert len(last) == 6 and last["3"].refers_to == "1" and last["5"].refers_to == "2" and last["1"].record_type == "response"
    assert sum(r.record_id == "4" for r in chunks) == 16
    assert last["3"].digest_so_far == base64.b32encode(hashlib.sha1(("é" * 50).encode()).digest()).decode()
    assert b"".join(r.data for r in sorted(chunks, key=lambda r: r.chunk) if r.record_id == "1").decode() == "é" * 50


def test_archive_writer_makes_no_copy_of_a_long_page(scratch):
    size = 48 << 20
    kinds = {"page_id": pa.int64(), "url": pa.string(), "html": pa.string(), "refers_to": pa.int64(), "is_revisit": pa.bool_()}
    page = pa.RecordBatch.from_pylist([dict(zip(kinds, (1, None, "é" * (size // 2), None, False), strict=True))], pa.schema(kinds))
    tracemalloc.start()
    (written,) = archives._write(iter([page]), scratch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < size / 4
    with gzip.open(os.path.join(scratch, written.column("archive")[0].as_py())) as stream:
        *_, last = archives.read_records(stream, 1 << 20)
    assert last[5:] == (size, archives.base32_digest(hashlib.sha1("é".encode() * (size // 2)).digest()), True)


def test_model_beats_word_counts_on_held_out_texts(spark, empty):
    # Made-up texts in which each word decides the next.
    pick = random.Random(2)
    follow = {w: [f"w{(7 * w + k) % 60}" for k in (1, 2)] for w in range(60)}
    texts = []
    for i in range(1500):
        text = ["w0"]
        while len(text) < 60:
            text.append(pick.choice(follow[int(text[-1][1:])]))
        texts.append((i, " ".join(text)))
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(2)
    got = [r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 1, passes=12).collect() if r.held_out]
    assert sum(r.score for r in got) > 0.95 * sum(r.base_score for r in got)
    assert language_model.score_texts(empty, F.lit(False)).count() == 0


def _expected_ids(rows, path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return [np.array([*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 2], "<u4").tobytes() for r in rows]


@pytest.mark.parametrize("size", [0, 1, 15, 300, 4351, 5000])
def test_training_reads_every_token(size):
    net = language_model.initial_network(np.array([5.0, 3.0, 1.0]), 2.0, side=4)
    tokens = np.random.default_rng(3).integers(0, 4, size)
    totals = net.filled(np.ones(len(net.flat())))
    # The new network's predictions don't depend on its state, and at rate 0 it stays as it is.
    expected = language_model.predict(net, np.zeros((size, language_model.STATE), np.float32), tokens).sum() if size else 0
    assert language_model.train(net, tokens, totals, rate=0) == pytest.approx(expected, rel=1e-4)


def test_vocabulary_grows_and_stays_a_distribution():
    sides = [language_model.classes_for(n) for n in (0, 10**5, 10**7, 10**12)]
    assert sides[0] == sides[1] < sides[2] < sides[3] == 256
    random = np.random.default_rng(4)
    net = language_model.initial_network(random.integers(1, 99, 50), 7.0, side=9)
    net = net.filled(net.flat() + random.normal(size=len(net.flat())) / 5)
    words = np.arange(1 + 8 * 9)
    state = np.tile(random.normal(size=language_model.STATE).astype(np.float32), (len(words), 1))
    assert np.exp(language_model.predict(net, state, words)).sum() == pytest.approx(1, rel=1e-4)


def test_far_logits_keep_their_probabilities():
    # Made-up biases beyond the range of a 32-bit exponential.
    net = language_model.initial_network(np.ones(6), 1.0, side=4)
    for far in (-200, 200):
        moved = net.filled(net.flat())
        moved.classes[-1] += far
        moved.words[:, -1] += far
        state, words = np.zeros((13, language_model.STATE), np.float32), np.arange(13)
        expected = language_model.predict(net, state, words)
        assert language_model.predict(moved, state, words) == pytest.approx(expected, abs=1e-3)


def test_slopes_follow_the_predictions():
    # Made-up weights; each slope is compared with the change of the summed log probability.
    random = np.random.default_rng(5)
    net = language_model.initial_network(random.integers(1, 9, 6), 2.0, side=4)
    net = net.filled(net.flat() + random.normal(size=len(net.flat())) / 5)
    words, states = random.integers(0, 13, 40), random.normal(size=(40, language_model.STATE)).astype(np.float32)
    slopes = net.filled(np.zeros(len(net.flat())))
    _, pull = language_model.predict(net, states, words, slopes)
    total = lambda: float(language_model.predict(net, states, words).sum())
    for values, slope, at in ((net.classes, slopes.classes, (2, 1)), (net.words, slopes.words, (1, -1, 2)), (states, pull, (7, 3))):
        values[at] += 0.05
        above = total()
        values[at] -= 0.1
        assert (above - total()) / 0.1 == pytest.approx(slope[at], abs=0.02)
        values[at] += 0.05


def test_encoding_returns_its_memory():
    # Made-up text of 8 MB.
    text = " ".join(f"w{i % 5000}" for i in range(1_400_000))
    batch = pa.record_batch({"key": [1], "text": [text]})
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")

    def resident_mb() -> float:
        with open("/proc/self/statm") as f:
            return int(f.read().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6

    encode = lambda: sum(x.num_rows for x in token_files._encode(iter([batch]), path))
    encode()
    pa.default_memory_pool().release_unused()
    before = resident_mb()
    encode()
    assert resident_mb() < before + 20


def test_packing_keeps_every_token(docs, rows, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(docs, path, capacity=512).collect()
    want = sorted(_expected_ids(rows, path))
    assert sum(r.length for r in pieces) == sum(map(len, want)) // 4
    whole = sorted(bytes(r.ids) for r in pieces if r.length == r.doc_tokens)
    assert whole == [x for x in want if len(x) <= 4 * 512]
    ends = {}
    for r in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 512
    assert packing.pack_documents(empty, path).count() == 0


def test_differencing_balances():
    sizes = [random.Random(1).randint(1, 900) for _ in range(300)]
    loads = [sum(sizes[i] for i in own) for own in packing.differenced(sizes, 20)]
    assert sum(loads) == sum(sizes) and max(loads) - min(loads) < 0.02 * max(loads)


def test_token_files_round_trip(docs, rows, empty, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(docs, f"file://{scratch}/t", path)
    got = token_files.read_token_files(files, f"file://{scratch}/t").collect()
    assert sorted(bytes(r.ids) for r in got) == sorted(_expected_ids(rows, path))
    before = 0
    for r in sorted(got, key=lambda r: r.start):
        assert r.start == before and r.ids_crc32 == zlib.crc32(r.ids)
        before += r.n_tokens
    none = token_files.write_token_files(empty, f"file://{scratch}/e", path)
    assert token_files.read_token_files(none, f"file://{scratch}/e").count() == 0


def test_code_lengths_are_limited_and_complete():
    lengths = token_files.code_lengths(np.array([2**k for k in range(30)] + [0])).astype(int)
    assert lengths[-1] == 0 and lengths.max() == 16 and sum(2.0 ** -lengths[:-1]) == 1
