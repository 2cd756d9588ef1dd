import hashlib
import random
import re

from citypulse.llm.infill import cut_infill
from citypulse.llm.queries import infill_documents

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def cut_plainly(doc_id, text):
    """n, form, prefix and middle length, and output, worked out one token at a time."""
    text, digest = text or "", sha256(f"42:{'' if doc_id is None else doc_id}")
    units = UNIT.findall(text)
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, None)))
    form = "spm" if h[3] % 100 < 80 else "psm"
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if form == "spm" else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), form, len(prefix), len(middle), output


def test_examples_equal_plain_computation(spark, make_documents, odd_texts):
    rng = random.Random(6)
    parts = ["a", "Zé", "😀", " ", "\t", "\n", "\x0b", "\x1c", " ", "<", "<P", "P>", ">", "$1", "\\", "(", "{2}+"]
    texts = [*odd_texts, "one <M> two", "word " * 200_000, " " * 100_000, "x",
             *("".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(600))]
    documents = make_documents(texts).unionByName(spark.createDataFrame([(None, "no id here")], "doc_id long, text string"),
                                                  allowMissingColumns=True)
    rows = cut_infill(documents).collect()
    found = {r["doc_id"]: tuple(r)[1:] for r in rows}
    assert found == {i: cut_plainly(i, t) for i, t in [*enumerate(texts), (None, "no id here")]}
    assert {r["form"] for r in rows} == {"plain", "spm", "psm"}
    assert cut_infill(make_documents([])).count() == 0


def test_texts_are_rebuilt_exactly(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()
    expected = []
    for doc_id, text in documents:
        *head, output = cut_plainly(doc_id, text)
        expected.append((doc_id, *head, sha256(output), sha256(text or "")))
    assert sorted(map(tuple, infill_documents(spark, odd_dir).collect())) == sorted(expected)
