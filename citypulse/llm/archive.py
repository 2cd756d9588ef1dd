"""Token archives: a corpus as compressed token ids, in the order of its documents."""

from __future__ import annotations

import os
import re
from array import array
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from citypulse.llm.id_coder import decode_blocks, encode_blocks
from citypulse.llm.words import slices, text_bytes


#: What a tokenizer that splits words into letters, digits and punctuation finds in lower-case Latin-1 text.
PIECES = re.compile(r"'(?:s|t|re|ve|m|ll|d)|[a-zªµºß-öø-ÿ]+|[0-9²³¹¼-¾]|[^a-zªµºß-öø-ÿ0-9²³¹¼-¾\t-\r \x85\xa0]+")
WIDE = re.compile("[^\0-\xff]")
SPACES = re.compile("[\t-\r ]+")
#: Stands between pieces that are encoded as one text.
BETWEEN = "\x01"


def _pieces(text: str) -> list[str]:
    if not WIDE.search(text):
        return PIECES.findall(text.lower())
    return [p for word in SPACES.split(text) for p in ([word] if WIDE.search(word) else PIECES.findall(word.lower()))]


class _Merged(dict):
    """Ids of pieces, as bytes. Latin-1 pieces are encoded when they are first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.merge, split = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str
        #: How the tokenizer's merges write each character.
        self.written = {c: "".join(part for part, _ in split(chr(c))) for c in range(256)}

    def __missing__(self, piece: str) -> bytes:
        self[piece] = ids = array("i", [t.id for t in self.merge(piece.translate(self.written))]).tobytes()
        return ids


class WordTokenizer:
    """Encodes texts with a lower-casing ``tokenizers`` file that never joins words across white space.

    Latin-1 words are cut into the tokenizer's own pieces: runs of letters, digits and
    punctuation, in lower case, so the library only has to apply its merges to them. Other
    words are pieces as they stand, and take all of its steps, many at a time. The ids of
    up to ``limit`` pieces are remembered, so only new ones reach the library.
    Broadcast as its settings: every Python worker builds its own and keeps it from task
    to task.
    """

    def __init__(self, definition: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.settings, self.limit = (definition, limit), limit
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.between, = self.tokenizer.encode(BETWEEN, add_special_tokens=False).ids
        self.known = _Merged(self.tokenizer)

    def __reduce__(self):
        return WordTokenizer, self.settings

    def _learn(self, pieces: list[str]) -> None:
        """Remember the ids of new pieces, encoded a thousand at a time."""
        single = [p for p in pieces if BETWEEN in p]
        found = self.tokenizer.encode_batch_fast(single, add_special_tokens=False)
        self.known.update((p, array("i", f.ids).tobytes()) for p, f in zip(single, found))
        rest = [p for p in pieces if BETWEEN not in p] if single else pieces
        for own in (rest[i:i + 1000] for i in range(0, len(rest), 1000)):
            found, = self.tokenizer.encode_batch_fast([f" {BETWEEN} ".join(own)], add_special_tokens=False)
            ids = np.array(found.ids, np.int32)
            ends = np.append(np.flatnonzero(ids == self.between), len(ids)) * 4
            cuts = map(slice, [0, *(ends[:-1] + 4).tolist()], ends.tolist())
            self.known.update(zip(own, map(ids.tobytes().__getitem__, cuts), strict=True))

    def __call__(self, texts: list[bytes]) -> list[np.ndarray]:
        """The ids of each UTF-8 text, without special tokens."""
        if len(self.known) > self.limit:
            self.known.clear()
        plain = [t.decode() for t in texts]
        cut = [_pieces(t) for t in plain]
        wide = {p for t, pieces in zip(plain, cut) if WIDE.search(t) for p in pieces if WIDE.search(p)}
        self._learn(list(wide.difference(self.known)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.int32) for pieces in cut]


def write_archive(spark: SparkSession, documents: DataFrame, tokenizer_file: str, path: str, end_id: int = 1,
                  segment_ids: int = 4_000_000) -> None:
    """Write the token ids of all whole texts of ``documents`` (doc_id, text) below ``path``.

    Ids are in ascending order of doc_id, each document followed by ``end_id``; a null
    text is that alone. The archive is a Parquet table of segments: ``part`` and
    ``offset`` (the ids before the segment in its part), the doc_ids and lengths of
    its documents, and the compressed ``blocks``. Blocks carry a checksum and are
    decoded without the others. A segment holds whole documents of about ``segment_ids``
    ids. Repeated rows are each written.
    """
    shared = spark.sparkContext.broadcast(WordTokenizer(Path(tokenizer_file).read_text(encoding="utf-8")))
    size = shared.value.tokenizer.get_vocab_size()
    kind, end = documents.schema["doc_id"].dataType.simpleString(), np.array([end_id], np.int32)

    def encode(frames):
        part, offset, doc_ids, held, total = TaskContext.get().partitionId(), 0, [], [], 0

        def segment():
            blocks = encode_blocks(np.concatenate(held), id_bits=max(16, (size - 1).bit_length()))
            return pd.DataFrame({"part": [part], "offset": [offset], "doc_ids": [doc_ids],
                                 "lengths": [[len(x) for x in held]], "blocks": [blocks]})

        for piece in slices(frames):
            for doc_id, ids in zip(piece["doc_id"], shared.value(list(piece["text"]))):
                doc_ids.append(doc_id)
                held.append(np.concatenate([ids, end]))
                total += len(ids) + 1
                if total >= segment_ids:
                    yield segment()
                    offset, doc_ids, held, total = offset + total, [], [], 0
        if held:
            yield segment()

    (documents.select("doc_id", text_bytes())
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInPandas(encode, f"part int, offset long, doc_ids array<{kind}>, lengths array<int>, blocks array<binary>")
     .write.parquet(path))


def read_archive(spark: SparkSession, path: str, id_bits: int = 16) -> DataFrame:
    """Decode an archive: doc_id, ``start`` (the ids of all documents before it) and ``ids``.

    ``ids`` are little-endian unsigned 32-bit integers, end ids included. A damaged
    block is an error.
    """
    table = spark.read.parquet(path)
    kind = table.schema["doc_ids"].dataType.elementType.simpleString()
    sizes = table.groupBy("part").agg(F.sum(F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    totals = sizes.orderBy("part").toPandas()  # one row for each written file
    before = dict(zip(totals["part"], totals["n"].cumsum() - totals["n"]))

    def decode(frames):
        for frame in frames:
            for row in frame.itertuples():
                ids = decode_blocks(list(row.blocks), id_bits).astype("<u4")
                ends = np.cumsum(row.lengths, dtype=np.int64)
                starts = ends - row.lengths
                yield pd.DataFrame({"doc_id": row.doc_ids, "start": starts + row.offset + before[row.part],
                                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    return table.mapInPandas(decode, f"doc_id {kind}, start long, ids binary")
