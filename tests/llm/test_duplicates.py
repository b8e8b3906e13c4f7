"""Exact and near duplicates against versions that compare all rows."""

import random
import re

import numpy as np
import pytest

from clickwell.operators.graph import connected_components
from clickwell.llm.exact_duplicates import distinct_texts, find_exact_duplicates
from clickwell.llm.near_duplicates import WORDS, alike, choose_bands, find_near_duplicates, gram_hashes, open_pairs, shared_bands, sketch


def test_spilled_tables_find_the_same_texts():
    draw = random.Random(3)
    texts = [b"t%d" % draw.randrange(300) for _ in range(2000)]
    records = [(hash(t) & (1 << 64) - 1, t, i, 1) for i, t in enumerate(texts)]
    for size in (1 << 30, 5_000, 300):  # one table, spill files, and files of files
        found = {t: (first, rows) for _, t, first, rows in distinct_texts(records, size)}
        assert found == {t: (texts.index(t), texts.count(t)) for t in set(texts)}


def test_equal_hashes_are_settled_by_the_texts():
    records = [(7, t, i, 1) for i, t in enumerate((b"a", b"b", b"a", b"c"))]
    assert sorted(r[1:] for r in distinct_texts(records, 1)) == [(b"a", 0, 2), (b"b", 1, 1), (b"c", 3, 1)]


def test_exact_duplicates(odd_docs, no_docs):
    docs = odd_docs.withColumnRenamed("score", "group_size")
    rows = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_exact_duplicates(docs).collect()}
    assert rows[0] == (0, 2, True) and rows[1] == (0, 2, False) and rows[2] == (2, 1, True)
    assert rows[4] == (4, 3, True) and rows[5] == rows[6] == (4, 3, False)
    assert rows[7] == (7, 2, True) and rows[8] == (7, 2, False) and len(rows) == 11
    repeated = find_exact_duplicates(docs.union(docs)).where("doc_id = 3").collect()
    assert [(r.group_size, r.kept) for r in repeated] == [(2, True)] * 2
    assert find_exact_duplicates(no_docs).collect() == []


def test_components(spark):
    draw = random.Random(9)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(draw.randrange(200, 300), draw.randrange(200, 300)) for _ in range(60)] + [(5, 5)]
    root = {n: n for link in links for n in link}
    for _ in range(50):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    alone = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert dict(map(tuple, found.collect())) == {n: r for n, r in root.items() if n not in alone}


def test_bands_reach_the_wanted_recall():
    bands, rows = choose_bands(0.8, 0.999, 100)
    assert bands * rows <= 100 and 1 - (1 - 0.8**rows) ** bands >= 0.999
    with pytest.raises(ValueError):
        choose_bands(0.1, 0.9999, 10)


def test_pairs_of_blocks_add_up():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 30, 60)).astype(np.uint64) for _ in range(30)]
    whole = alike(sets, None, 0.8)
    for i, a in enumerate(sets):
        assert whole[i].tolist() == [len(np.intersect1d(a, b)) / len(np.union1d(a, b)) >= 0.8 for b in sets]
    assert (alike(sets, 12, 0.8)[:12, 12:] == whole[:12, 12:]).all()


def test_a_pair_is_compared_in_its_first_shared_band_only():
    bands = [np.array(b) for b in ([-5, 2, 9], [2, 9], [-5, 9], [9], [9])]
    ids = np.array([0, 1, 2, 3, 3])
    pairs = open_pairs(bands, 9, ids, None)
    assert {(i, j) for i, j in zip(*np.nonzero(pairs)) if i < j} == {(0, 3), (0, 4), (1, 2), (1, 3), (1, 4), (2, 3), (2, 4)}
    assert {(i, j) for i, j in zip(*np.nonzero(open_pairs(bands, 9, ids, 2))) if i < j} == {(0, 3), (0, 4), (1, 2), (1, 3), (1, 4)}
    assert not open_pairs(bands[:2], 2, ids[:2], None)[0, 0] and open_pairs(bands[:2], 2, ids[:2], None)[0, 1]


def test_chains_of_unlike_texts_do_not_meet_in_one_place(spark):
    draw = random.Random(8)
    passages = [" ".join(f"w{draw.randrange(10**6)}" for _ in range(25)) for _ in range(603)]
    texts = spark.createDataFrame([(i, " ".join(passages[i : i + 4]), i) for i in range(600)], "id long, text string, text_hash long")
    sets = sketch(texts, WORDS, *choose_bands())
    links = [b for b in sets.select("id", "bands").collect()]
    firsts: dict[int, int] = {}
    joined = sum(firsts.setdefault(band, r.id) != r.id for r in links for band in r.bands)
    assert joined > 600  # the texts form long chains through shared bands
    assert max(r.n for r in shared_bands(sets).collect()) <= 4


def test_rows_without_an_id_and_with_repeated_ids(spark):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(None, text), (None, text), (1, text), (2, text + " more"), (2, "something else entirely"), (3, "something else entirely"), (2, text + " more")]
    found = sorted(map(tuple, find_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()), key=str)
    assert [r[:2] for r in found] == [(1, 1), (2, 1), (2, 1), (2, 1), (3, 1), (None, None), (None, None)]


@pytest.mark.parametrize("block", [1000, 15])
def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr("clickwell.llm.near_duplicates.BLOCK_DOCUMENTS", block)
    draw = random.Random(4)
    base = [[f"w{draw.randrange(500)}" for _ in range(80)] for _ in range(12)]
    texts = []  # made-up copies with up to three changed words
    for i in range(90):
        words = list(base[min(i % 40, 11)])
        for _ in range(draw.randrange(4)):
            words[draw.randrange(80)] = f"new{draw.randrange(9)}"
        texts.append(" ".join(words) if i % 3 else " ".join(words).upper() + "!")
    texts += [None, "", "?!", "one two", "One, two"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = [set(gram_hashes(t).tolist()) for t in texts]
    alike = [{j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    classes = list(range(len(texts)))
    for _ in range(20):
        classes = [min([classes[i], *(classes[j] for j in alike[i])]) for i in range(len(texts))]
    found = {r.doc_id: (r.class_id, r.links) for r in find_near_duplicates(docs).collect()}
    assert found == {i: (classes[i], len(alike[i])) for i in range(len(texts))}
    assert re.search("w", texts[1]) and max(map(len, alike)) > 15


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: (r.class_id, r.links) for r in find_near_duplicates(odd_docs).collect()}
    assert found[0] == (0, 0) and found[1] == (1, 0) and found[5] == (4, 2) and found[8] == (7, 1) and len(found) == 11
    assert find_near_duplicates(no_docs).collect() == []
