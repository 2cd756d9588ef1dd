from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from citypulse.llm.components import connected_components
from citypulse.llm.decontaminate import align, find_contamination, plain_words
from citypulse.llm.repeats import remove_repeats
from citypulse.llm.simhash import fingerprint, near_fingerprints, simhash_groups


def strip_by_counting(texts, window):
    """Every window counted in one dictionary."""
    words = [(t or "").encode().split() for t in texts]
    counts = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        covered = [False] * len(w)
        for i in range(len(w) - window + 1):
            if counts[tuple(w[i:i + window])] > 1:
                covered[i:i + window] = [True] * window
        yield b" ".join(x for x, c in zip(w, covered) if not c).decode(), len(w), sum(covered)


@pytest.mark.parametrize(("window", "shard"), [(35, 20_000), (6, 20_000), (6, 4)])
def test_repeats_equal_a_count_of_all_windows(spark, make_documents, odd_texts, window, shard):
    texts = [*odd_texts, "p q r " * 40, odd_texts[10] + " and one word more"]
    rows = sorted(remove_repeats(spark, make_documents(texts), window, shard).collect())
    assert [tuple(r)[1:] for r in rows] == list(strip_by_counting(texts, window))


def test_repeats_of_an_empty_table(spark, make_documents):
    assert remove_repeats(spark, make_documents([])).count() == 0


def fingerprint_by_bits(text, width=4):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("width", [1, 3, 4, 9])
def test_fingerprints_of_any_shingle_width(odd_texts, width):
    """Also of texts with fewer words than a shingle, and of words parted by several kinds of white space."""
    texts = [*odd_texts, "One", "one\x0bTWO", "one\u00a0two \f three\r\nÉFOUR"]
    assert [fingerprint((t or "").encode(), width) for t in texts] == [fingerprint_by_bits(t, width) for t in texts]


def groups_by_pairs(values, radius):
    """Components over all pairs: the smallest position that can be reached."""
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= radius and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_simhash_groups_equal_all_pairs(spark, make_documents, odd_texts):
    rows = sorted(simhash_groups(spark, make_documents(odd_texts), max_distance=12).collect())
    values = [fingerprint_by_bits(t) for t in odd_texts]
    assert [int(r["fingerprint"], 16) for r in rows] == values
    assert [r["component_id"] for r in rows] == groups_by_pairs(values, 12)
    assert simhash_groups(spark, make_documents([])).count() == 0


@pytest.mark.parametrize("tile", [10_000, 60])
def test_fingerprint_links_with_strips(spark, tile):
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 63, 60)
    values = sorted({int(b) ^ (1 << int(x)) ^ (1 << int(y)) for b in base for x, y in rng.integers(0, 62, (4, 2))})
    links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "fingerprint long"), 4, tile)
    found = {r["node"]: r["component"] for r in connected_components(spark, links).collect()}
    assert [found.get(v, v) for v in values] == [values[g] for g in groups_by_pairs(values, 4)]


def test_components_of_a_chain_with_loops_and_nulls(spark):
    links = [(i, i + 1) for i in range(50)] + [(7, 7), (None, 3), (90, 80), (90, 80)]
    found = connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(found) == [(i, 0) for i in range(51)] + [(80, 80), (90, 80)]


def test_alignment_score_and_range():
    assert align(np.array([9, 1, 2, 3, 9]), np.array([1, 2, 3])) == (6, 1, 4)
    assert align(np.array([9, 1, 2, 7, 3, 4]), np.array([1, 2, 3, 4])) == (7, 1, 6)
    assert align(np.array([9, 8]), np.array([1, 2])) == (0, 0, 0)


def test_contamination_finds_edited_copies_only(spark, make_documents):
    words = [f"w{i}" for i in range(40)]
    edited = [w if i % 8 else "changed" for i, w in enumerate(words)]
    clean = " ".join(f"c{i}" for i in range(90))
    texts = [clean, f"{clean} {' '.join(words).upper()}!", f"{clean} {' '.join(edited)} {clean}", None, "",
             f"{clean} {' '.join(words[:6])} {clean}"]
    items = spark.createDataFrame([(7, " ".join(words)), (7, " ".join(words)), (8, None), (9, "w1 w2")],
                                  "item_id long, text string")
    for block_words in (1_000_000, 20):
        found = find_contamination(spark, make_documents(texts), items, block_words=block_words).collect()
        assert {(r["doc_id"], r["item_id"]) for r in found} == {(1, 7), (2, 7)}
        assert [r["first_word"] for r in sorted(found)][0] == 90
    assert find_contamination(spark, make_documents(texts), items.limit(0)).count() == 0
    assert find_contamination(spark, make_documents([]), items).count() == 0


def test_contamination_finds_copied_parts_of_long_items(spark, make_documents):
    item = [f"w{i}" for i in range(200)]
    clean = " ".join(f"c{i}" for i in range(90))
    texts = [f"{clean} - {' '.join(item[100:150])} {clean}", f"{clean} {' '.join(item[100:120])} {clean}", clean]
    found = find_contamination(spark, make_documents(texts),
                               spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    assert [(r["doc_id"], r["similarity"], r["first_word"], r["n_words"]) for r in found] == [(0, 0.25, 91, 50)]


def test_plain_words_equal_a_filter_of_every_word(odd_texts):
    texts = [*odd_texts, "Don't_stop \x1c \x0b NOW\u00a0or ΟΔΟΣ, ΟΔΟΣ İzmir -- ² ½ e\u0301"]
    for text in texts:
        raw = (text or "").encode()
        kept = ["".join(filter(str.isalnum, w.decode().lower())).encode() for w in raw.split()]
        assert plain_words(raw) == [w for w in kept if w]


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(4)
    for _ in range(200):
        passage, item = rng.integers(0, 4, rng.integers(1, 25)), rng.integers(0, 4, rng.integers(1, 12))
        table = np.zeros((len(item) + 1, len(passage) + 1), int)
        for i, word in enumerate(item):
            for j, other in enumerate(passage):
                table[i + 1, j + 1] = max(0, table[i, j] + (2 if word == other else -1),
                                          table[i, j + 1] - 1, table[i + 1, j] - 1)
        assert align(passage, item)[0] == table.max()
