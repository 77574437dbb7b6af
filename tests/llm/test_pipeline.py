"""Each stage of the corpus pipeline on small made-up rows, odd ones among them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

# The last columns clash with names that the stages use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id string, kept string, hits string"
ODD = {900: None, 901: "", 902: " \n\t"}


@pytest.fixture(scope="module")
def prose():
    pick = random.Random(11)
    words = ["".join(pick.choice("adeilnorst") for _ in range(pick.randint(3, 8))) for _ in range(2000)]
    return lambda n: " ".join(pick.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, prose, tmp_path_factory):
    """A data folder with labels and benchmark items; gives its path and an item's text."""
    folder, item = str(tmp_path_factory.mktemp("tables")), prose(40)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "two words")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, item


def _docs(spark, texts):
    rows = [(i, t, "en", "s", None if t is None else len(t), "r", "i", "k", "h") for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _ids(docs):
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    return Counter(r.doc_id for r in docs.collect())


def test_quality_stage_drops_only_rejected_texts(spark, prose, tables):
    good, looped = [(i, prose(60)) for i in range(20)], (50, "the same eight words again and again here " * 20)
    docs = _docs(spark, [*good, good[0], looped, (51, "too short"), (None, prose(60)), (52, prose(50_000)), *ODD.items()])
    kept = _ids(pipeline.keep_good_texts(spark, docs, tables[0]))
    assert kept == Counter([*range(20), 0, None, 52])


def test_near_duplicate_stage_keeps_one_of_each_group(spark, prose, tables):
    base = prose(120)
    copies = [(i, base if i % 2 else f"{base} {i}") for i in range(30)]
    others = [(i, prose(60)) for i in range(100, 120)]
    docs = _docs(spark, [*copies, *others, others[0], others[0], *ODD.items()])
    kept = _ids(pipeline.keep_one_of_each_group(spark, docs, tables[0]))
    assert sum(kept[i] for i, _ in copies) == 1
    assert {i: n for i, n in kept.items() if i >= 100} == {i: 1 for i, _ in [*others, *ODD.items()]}


def test_benchmark_stage_drops_texts_with_a_passage(spark, prose, tables):
    folder, item = tables
    hit = [(1, f"{prose(50)} {item} {prose(9)}"), (2, item.upper()), (3, f"{prose(30_000)} {item}")]
    clean = [(i, prose(80)) for i in range(10, 30)]
    docs = _docs(spark, [*hit, hit[0], *clean, clean[0], (None, prose(20)), *ODD.items()])
    kept = _ids(pipeline.drop_benchmark_passages(spark, docs, folder))
    assert kept == Counter([*(i for i, _ in clean), 10, None, *ODD])


def test_secrets_stage_masks_and_keeps_all_rows(spark, prose, tables):
    """The credentials are made up."""
    docs = _docs(spark, [(1, "my password: hunter22 ok"), (1, "my password: hunter22 ok"), (2, "plain é text"), *ODD.items()])
    rows = pipeline.mask_secrets(spark, docs, tables[0]).collect()
    found = Counter((r.doc_id, r.text, r.n_chars) for r in rows)
    masked = "my [SECRET] ok"
    expected = [(1, masked, len(masked))] * 2 + [(2, "plain é text", 12)] + [(i, t, None if t is None else len(t)) for i, t in ODD.items()]
    assert found == Counter(expected)


def test_packing_stage_places_every_token_once(spark, prose, tables):
    docs = _docs(spark, [(1, prose(9000)), *((i, prose(300)) for i in range(10, 40)), *ODD.items()])
    pieces = pipeline.pack_windows(spark, docs, tables[0]).collect()
    lengths, used = Counter(), {}
    for p in pieces:
        lengths[p.doc_id] += p.length
        used.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert lengths == {p.doc_id: p.doc_tokens for p in pieces} and lengths.keys() == {1, *range(10, 40), *ODD}
    for window in used.values():
        ends = [0, *(a + n for a, n in sorted(window))]
        assert [a for a, _ in sorted(window)] == ends[:-1] and ends[-1] <= 4096


@pytest.mark.parametrize("stage", [s for _, s in pipeline.STAGES])
def test_stages_accept_empty_tables(spark, tables, stage):
    assert stage(spark, _docs(spark, []), tables[0]).count() == 0
