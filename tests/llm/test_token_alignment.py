"""Token alignment against whole-text encoding and a comparison of every pair of tokens."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tripspark.llm import token_alignment
from tripspark.llm.token_alignment import align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def spans(tokens):
    at = 0
    for i, b in tokens:
        yield i, at, at + len(b)
        at += len(b)


def plain(docs):
    one = Tokenizer.from_file(FILES[0])
    one.encode_special_tokens = True
    two = sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    byte = token_alignment._byte_level()
    rows, held = [], Counter()
    for doc_id, text in docs:
        links, groups = [], []
        if text:
            a = [(i, bytes(byte[c] for c in one.id_to_token(i))) for i in one.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, bytes([int(p[3:5], 16)]) if two.is_byte(i) else p.replace("▁", " ").encode())
                 for i in two.encode(text) for p in [two.id_to_piece(i)]]
            want = (" " + text).encode()
            if b"".join(x for _, x in a) != want or b"".join(x for _, x in b) != want:
                a = b = []
            a, b = list(spans(a)), list(spans(b))
            links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
            low = 0
            for cut in sorted({e for *_, e in a} & {e for *_, e in b}):
                groups.append("|".join(",".join(str(i) for i, s, e in side if low <= s and e <= cut) for side in (a, b)))
                low = cut
        else:
            a = b = []
        held.update(set(links))
        rows.append((doc_id, len(a), len(b), links, groups))
    most = defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return sorted((d or 0, n_a, n_b, len(g), len(links), sum(held[x] == most[x[0]] for x in links), sum(held[x] for x in links),
                   hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for d, n_a, n_b, links, g in rows)


def made_up_documents(seed):
    rng = random.Random(seed)
    bits = ["the", "Über", "don't", "'s", "12345", "語語", "ﬁ", "é", "<|endoftext|>", "<s>", "</s>", "<0x0A>", "!!", "🙂", "nbsp\xa0", "\x1c",
            "\x00", "x" * 300, "unbelievable", "_", "​", "　", "a-b"]
    gaps = [" ", " ", " ", "  ", "    ", "\n", "\n ", " \n", "\t", "\r\n", "", "\x85 ", "\xa0 "]
    text = lambda n: "".join(rng.choice(bits) + rng.choice(gaps) for _ in range(n))
    docs = [(i, text(rng.randint(1, 40))) for i in range(120)]
    return docs + [(200, None), (201, ""), (202, " "), (203, "   "), (204, "\n"), (205, "a ▁ b"), (206, "a▁"), (None, text(5)), (7, text(5)),
                   (208, text(400)), (209, "ab" * 900), (210, " x"), (211, "x ")]


@pytest.mark.parametrize("seed,stretch,pairs,chunk", [(1, 128, 1 << 20, 1 << 21), (2, 3, 40, 300)])
def test_against_all_token_pairs(spark, monkeypatch, seed, stretch, pairs, chunk):
    monkeypatch.setattr(token_alignment, "BROADCAST_PAIRS", pairs)
    docs = made_up_documents(seed)
    one, two = (make(open(path, "rb").read()) for make, path in
                zip((token_alignment.Vocabulary.byte_level, token_alignment.Vocabulary.pieces), FILES))
    whole = token_alignment.align([t or "" for _, t in docs], token_alignment.Words(one, two))
    monkeypatch.setattr(token_alignment, "STRETCH", stretch)
    monkeypatch.setattr(token_alignment, "WORDS_AT_ONCE", 2)
    monkeypatch.setattr(token_alignment, "MAX_WORDS", chunk)
    cut = token_alignment.align([t or "" for _, t in docs], token_alignment.Words(one, two))
    assert whole.drop(columns=["pairs", "times"]).equals(cut.drop(columns=["pairs", "times"]))
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert sorted((r[0] or 0, *r[1:]) for r in align_tokenizers(df, *FILES).collect()) == plain(docs)


def test_empty_table_and_clashing_columns(spark):
    df = spark.createDataFrame([(1, "one two", 5)], "doc_id long, text string, pairs int")
    assert align_tokenizers(df.limit(0), *FILES).count() == 0
    assert align_tokenizers(df, *FILES).first()["n_links"] == 2
