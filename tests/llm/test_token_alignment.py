"""Token alignment against the tokenizers' output for whole texts, on texts made up for the test."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest

from txn_analytics.llm.token_alignment import align_tokens

ODD = ["▁", " ", "  ", "\n", "\r\n", "\t", ".", "'s", "é", "漢字", "23", "<s>", "<|endoftext|>", "a", "the", "\x00", "🙂"]
ODD += ["　", "\xa0", "\x85", "\x1c", "World", "é", "​", "!", "--", "ß", "\x0c"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def tokens(files):
    """Ids and bytes of each token of both tokenizers, for a whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    a, b = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    # The tokenizer's own writing of every byte that UTF-8 can hold.
    symbols = {}
    for c in map(chr, [*range(0x800), *range(0x800, 0xD800, 64), *range(0xE000, 0x110000, 4096)]):
        written = "".join(part for part, _ in ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(c))
        symbols.update(zip(written, c.encode()))

    def of(text: str):
        found = a.encode(" " + text, add_special_tokens=False)
        in_a = [(i, bytes(symbols[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
        in_b = []
        for i in b.encode(text):
            piece = b.id_to_piece(i)
            in_b.append((i, bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()))
        return in_a, in_b

    return of


def _links(in_a: list, in_b: list) -> tuple[list[tuple[int, int]], str]:
    """All linked ids, and the written groups, from the owner of every byte."""
    owner_a = [k for k, (_, piece) in enumerate(in_a) for _ in piece]
    owner_b = [k for k, (_, piece) in enumerate(in_b) for _ in piece]
    links = [(in_a[i][0], in_b[j][0]) for i, j in dict.fromkeys(zip(owner_a, owner_b))]
    groups, first = [], 0
    for at in range(1, len(owner_a) + 1):
        if at == len(owner_a) or (owner_a[at] != owner_a[at - 1] and owner_b[at] != owner_b[at - 1]):
            sides = [(tokens, dict.fromkeys(owner[first:at])) for tokens, owner in ((in_a, owner_a), (in_b, owner_b))]
            groups.append("|".join(",".join(str(tokens[k][0]) for k in own) for tokens, own in sides))
            first = at
    return links, ";".join(groups)


def test_alignment_equals_that_of_whole_texts(spark, files, tokens):
    rnd = random.Random(1)
    texts = ["".join(rnd.choices(ODD, k=rnd.randint(1, 14))) for _ in range(600)]
    texts += [" ".join(rnd.choices(["the", "naïve", "running", "tokens", "漢字", "x1"], k=40)) for _ in range(60)]
    texts += [None, "", " ", "\n", "x" * 30_000, "the cat " * 3000]
    rows = [*enumerate(texts), (None, "the cat"), (None, "the cat"), (5, texts[5]), (5, "other")]
    links, groups, sizes = [], [], []
    for _, text in rows:
        in_a, in_b = tokens(text) if text else ([], [])
        if not text or any(b"".join(p for _, p in side) != (" " + text).encode() for side in (in_a, in_b)):
            in_a, in_b = [], []
        found, written = _links(in_a, in_b) if in_a else ([], "")
        links.append(found)
        groups.append(written)
        sizes.append((len(in_a), len(in_b)))
    count = Counter(pair for found in links for pair in found)
    highest: Counter = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    want = Counter()
    for (doc_id, _), found, written, size in zip(rows, links, groups, sizes):
        best = sum(count[p] == highest[p[1]] for p in found)
        n_groups = written.count(";") + 1 if written else 0
        want[(doc_id, *size, n_groups, len(found), best, sum(map(count.__getitem__, found)), written)] += 1
    docs = spark.createDataFrame([(*r, 1, "clash") for r in rows], "doc_id long, text string, row int, pairs string")
    assert Counter(map(tuple, align_tokens(docs, *files).collect())) == want
    digests = Counter(r["groups_sha256"] for r in align_tokens(docs, *files, digests=True).collect())
    assert digests == Counter(hashlib.sha256(g.encode()).hexdigest() if g else "" for g in groups)
    assert align_tokens(docs.limit(0), *files).count() == 0
