import hashlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoal.llm.alignment import align_tokens, document_alignments
from shoal.llm.tokens import tokenizer_file

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def byte_letters():
    """The letters that stand for bytes: printable ones for themselves, the others from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class Plain:
    """Alignment token by token, straight from both libraries."""

    def __init__(self):
        self.a, self.b = Tokenizer.from_file(tokenizer_file(BYTE_LEVEL)), SentencePieceProcessor(model_file=tokenizer_file(PIECES))
        self.a.encode_special_tokens = True
        self.letters = byte_letters()

    def groups(self, text):
        if not text:
            return []
        found = self.a.encode(" " + text, add_special_tokens=False)
        a = [(i, bytes(self.letters[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
        b = []
        for i in self.b.encode(text):
            piece = self.b.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()))
        if any(b"".join(t for _, t in side) != (" " + text).encode() for side in (a, b)):
            return []
        groups, at_a, at_b = [([], [])], 0, 0
        while a or b:
            if at_a <= at_b and a:
                i, t = a.pop(0)
                at_a += len(t)
                groups[-1][0].append(i)
            else:
                i, t = b.pop(0)
                at_b += len(t)
                groups[-1][1].append(i)
            if at_a == at_b:
                groups.append(([], []))
        return groups[:-1]


def expected(texts):
    """Rows of the result without ids, from (text, how many rows hold it)."""
    plain = Plain()
    groups = {t: plain.groups(t) for t in texts}
    links = {t: Counter((a, b) for left, right in g for a in left for b in right) for t, g in groups.items()}
    held, highest = Counter(), defaultdict(int)
    for t, n in texts.items():
        for pair in links[t]:
            held[pair] += n
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    rows = {}
    for t, g in groups.items():
        digest = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        rows[t] = (
            sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), sum(links[t].values()),
            sum(n for p, n in links[t].items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in links[t].items()),
            hashlib.sha256(digest.encode()).hexdigest() if digest else "",
        )
    return rows


ODD = ["<|endoftext|>", "<s> </s>", "日本語 テキスト", "😀😀 x", "ends in spaces   ", "  starts", "a\x00b", "é é", "12345 don't", "x" * 700, "\ttab\n\nbreaks"]


def test_alignment_equals_that_of_single_tokens(spark, odd_docs):
    texts = [r["text"] for r in odd_docs.select("text").collect() if len(r["text"] or "") < 100_000] + ODD
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumn("slots", F.lit(1))
    found = align_tokens(docs.repartition(3), tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES)).collect()
    rows = expected(Counter(texts))
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts)))
    for r in found:
        assert tuple(r)[1:] == rows[texts[r["doc_id"]]], texts[r["doc_id"]]


def test_documents_are_aligned_over_several_blocks(spark, sf001, monkeypatch):
    from shoal.llm import alignment

    monkeypatch.setattr(alignment, "ALIGNED_CHARACTERS", 20_000)
    monkeypatch.setattr(alignment, "BLOCK_CHARACTERS", 100_000)
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    rows = expected(Counter(texts.values()))
    found = document_alignments(spark, sf001).collect()
    assert len(found) == len(texts)
    assert all(tuple(r)[1:] == rows[texts[r["doc_id"]]] for r in found)


def test_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokens(none, tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECES)).count() == 0
