import itertools
import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from citypulse.llm.packing import best_fit, fewest_bins, pack_pieces, token_pieces
from citypulse.llm.queries import packed_documents
from citypulse.sources.tables import read_table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def fewest_by_search(lengths, capacity):
    """Every way to place the items one after the other."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if len(rooms) >= best:
            return
        if i == len(lengths):
            best = len(rooms)
            return
        for at in {room: k for k, room in enumerate(rooms) if room >= lengths[i]}.values():
            place(i + 1, [r - lengths[i] * (k == at) for k, r in enumerate(rooms)])
        place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def assert_sequences(rows, capacity):
    """No sequence is overfull, and the places in each follow each other without gaps."""
    rows = sorted(rows, key=lambda r: (r["sequence_id"], r["offset"]))
    for _, own in itertools.groupby(rows, key=lambda r: r["sequence_id"]):
        end = 0
        for row in own:
            assert row["offset"] == end
            end += row["length"]
        assert end <= capacity


def test_bound_and_packing_enclose_the_true_count():
    rng, certified = random.Random(3), 0
    for _ in range(300):
        capacity = rng.choice([10, 12, 17])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 9))]
        true = fewest_by_search(lengths, capacity)
        bound, used = fewest_bins(np.array(lengths), capacity), best_fit(np.array(lengths), capacity)[2]
        assert bound <= true <= used
        certified += bound == used
    assert certified > 250
    assert fewest_bins(np.array([6] * 10), 10) == 10
    assert fewest_bins(np.array([4] * 10), 10) == 5


@pytest.mark.parametrize("longest", [100, 60, 40])
def test_parts_exchange_rows_until_little_is_lost(spark, longest):
    rng = random.Random(longest)
    lengths = [rng.randint(1, longest) for _ in range(3000)] + [100] * 50
    pieces = spark.createDataFrame([(n, 7, None) for n in lengths], "length int, key int, offset string")
    rows = pack_pieces(spark, pieces, capacity=100, share=300).collect()
    assert sorted(r["length"] for r in rows) == sorted(lengths) and {r["key"] for r in rows} == {7}
    assert_sequences(rows, 100)
    alone = best_fit(np.array(lengths), 100)[2]
    assert fewest_bins(np.array(lengths), 100) <= len({r["sequence_id"] for r in rows}) <= alone * 1.005 + 1


def test_no_rows_and_impossible_lengths(spark):
    empty = spark.createDataFrame([], "length int")
    assert pack_pieces(spark, empty).count() == 0
    with pytest.raises(Exception, match="a length is not within 1 to 10"):
        pack_pieces(spark, spark.createDataFrame([(11,)], "length int"), capacity=10)


def test_pieces_hold_the_ids_of_the_public_library(spark, make_documents, odd_texts):
    found = {}
    for row in token_pieces(spark, make_documents(odd_texts), TOKENIZER, capacity=500).collect():
        assert len(row["ids"]) == 4 * row["length"] and row["start"] == 500 * row["piece"]
        found.setdefault(row["doc_id"], {})[row["piece"]] = np.frombuffer(row["ids"], "<u4").tolist()
    public = Tokenizer.from_file(TOKENIZER)
    for i, text in enumerate(odd_texts):
        ids = [*public.encode(text or "", add_special_tokens=False).ids, 1]
        assert [found[i][k] for k in range(len(found[i]))] == [ids[k:k + 500] for k in range(0, len(ids), 500)]


def test_all_documents_of_a_table_are_packed(spark, odd_dir):
    rows = packed_documents(spark, odd_dir).collect()
    assert_sequences(rows, 4096)
    assert len({r["sequence_id"] for r in rows}) == -(-sum(r["length"] for r in rows) // 4096)
    public = Tokenizer.from_file(TOKENIZER)
    expected = {}
    for doc_id, text in read_table(spark, odd_dir, "documents").select("doc_id", "text").collect():
        ids = np.array([*public.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        expected |= {(doc_id, i // 4096, i, min(4096, len(ids) - i)): zlib.crc32(ids[i:i + 4096])
                     for i in range(0, len(ids), 4096)}
    assert {(r["doc_id"], r["piece"], r["start"], r["length"]): r["ids_crc32"] for r in rows} == expected
