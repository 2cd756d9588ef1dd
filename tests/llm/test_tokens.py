import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from citypulse.llm.archive import WordTokenizer, read_archive, write_archive
from citypulse.llm.byte_bpe import SPLIT_PATTERN, TextEncoder, decoder, encode_documents
from citypulse.llm.id_coder import decode_blocks, encode_blocks


def test_byte_bpe_equals_the_public_library(ranks):
    public = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encode, rng = TextEncoder(ranks), random.Random(1)
    letters = list("aaabbcdeth nioé's'll 123!\n\t  \x1c\x85　漢字 Ω😀-")
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(5000)]
    for text in [*texts, "a" * 1001, "the" * 400, " " * 300, "=-" * 333]:
        assert encode(text).tolist() == public.encode_ordinary(text)


def test_byte_bpe_round_trip_of_a_table(spark, make_documents, odd_texts, ranks):
    encoded = encode_documents(spark, make_documents(odd_texts), ranks)
    rows = encoded.select("doc_id", decoder(spark, ranks)("ids").alias("data")).collect()
    assert {r["doc_id"]: bytes(r["data"]).decode() for r in rows} == {i: t or "" for i, t in enumerate(odd_texts)}
    assert encode_documents(spark, make_documents([]), ranks).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_coder_round_trip(seed):
    rng = np.random.default_rng(seed)
    ids = rng.integers(0, rng.choice([1, 3, 500, 1 << 16]), rng.integers(0, 3000))
    assert (decode_blocks(encode_blocks(ids, int(rng.integers(1, 900)))) == ids).all()


def test_coder_blocks_stand_alone_compress_and_report_damage():
    ids = np.tile(np.random.default_rng(0).integers(0, 40_000, 30), 100)
    blocks = encode_blocks(ids, 1000)
    assert (decode_blocks(blocks[1:2]) == ids[1000:2000]).all()
    assert sum(map(len, blocks)) < len(ids) / 2
    blocks[1] = blocks[1][:20] + bytes([blocks[1][20] ^ 1]) + blocks[1][21:]
    with pytest.raises(ValueError):
        decode_blocks(blocks)


def test_archive_returns_ids_in_document_order(spark, make_documents, odd_texts, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_archive(spark, make_documents(odd_texts), file, str(tmp_path / "archive"), segment_ids=5000)
    rows = sorted(read_archive(spark, str(tmp_path / "archive")).collect())
    public, start = Tokenizer.from_file(file), 0
    for row, text in zip(rows, odd_texts, strict=True):
        ids = [*public.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["start"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_only_words_beyond_latin_1_take_all_steps_of_the_tokenizer():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    public, own, steps = Tokenizer.from_file(file), WordTokenizer(open(file, encoding="utf-8").read()), []
    learn = own._learn
    own._learn = lambda pieces: (steps.extend(pieces), learn(pieces))
    # Made-up text with every Latin-1 character, in capitals and beside an apostrophe.
    texts = ["It'S Éa\x01b \x1c\xad 12¼ dŵr", "".join(map(chr, range(256))), *(f"{chr(c)}'{chr(c)}µ" for c in range(256))]
    for text, ids in zip(texts, own([t.encode() for t in texts]), strict=True):
        assert ids.tolist() == public.encode(text, add_special_tokens=False).ids
    assert steps == ["dŵr"]


def test_empty_archive(spark, make_documents, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_archive(spark, make_documents([]), file, str(tmp_path / "archive"))
    assert read_archive(spark, str(tmp_path / "archive")).count() == 0
