"""Tokenizer alignment against whole-text encodings and plain counting."""

from __future__ import annotations

import base64
import hashlib
import os
from collections import Counter

import pytest

from transitlake.llm.token_alignment import align_tokenizers, indexed_blocks, pair_counts, read_file

# Made-up texts with spaces in odd places, other scripts, names of special tokens and the piece model's own space sign.
TEXTS = ["Hello world, hello  worlds", "", None, " leading and trailing ", "a", "   ", "tabs\t and\n newlines \n\n end", "naïve café 東京 🙂🙂",
         "sign ▁ inside", "<|endoftext|> and <s> </s> <unk>", "x" * 3000, "don't  'quote'   it's", "Hello world, hello  worlds",
         "zero\x00byte   wide  space", "the the the the"]


@pytest.fixture(scope="module")
def files(workers):
    folder = os.environ["TOKENIZER_DIR"]
    return [read_file(workers, os.path.join(folder, name)) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def alignments(texts, files):
    """Groups and links of each text, from encodings of the whole text and overlaps of every token pair."""
    import sentencepiece
    import tokenizers
    a_model = tokenizers.Tokenizer.from_str(files[0].decode())
    a_model.encode_special_tokens = True
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:  # the same ids
        token = {int(i): base64.b64decode(t) for t, i in map(bytes.split, lines)}
    b_model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        a_bytes = [token[i] for i in a]
        b_bytes = [bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i)
                   else b_model.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(a_bytes) != b"".join(b_bytes):
            yield [], [], [], []
            continue
        spans = [[(sum(map(len, side[:i])), sum(map(len, side[:i + 1]))) for i in range(len(side))] for side in (a_bytes, b_bytes)]
        links = [(x, y) for x, (s, e) in zip(a, spans[0]) for y, (t, f) in zip(b, spans[1]) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, side) if start < e <= end)
                                   for ids, side in ((a, spans[0]), (b, spans[1]))))
            start = end
        yield a, b, groups, links


def test_alignment_equals_plain_counting(workers, files):
    short = [t if t is None or len(t) < 200 else t[:150] for t in TEXTS]
    expected = list(alignments(short, files))
    held = Counter(pair for *_, links in expected for pair in set(links))
    best = {}
    for (a, _), n in held.items():
        best[a] = max(n, best.get(a, 0))
    docs = workers.createDataFrame([(i, t, "x") for i, t in enumerate(short)], "doc_id long, text string, pair string").repartition(3)
    got = {r.doc_id: r for r in align_tokenizers(docs, *files).collect()}
    assert len(got) == len(short)
    for i, (a, b, groups, links) in enumerate(expected):
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(got[i]) == (i, len(a), len(b), len(groups), len(links), sum(held[p] == best[p[0]] for p in links),
                                 sum(held[p] for p in links), digest), short[i]


def test_pair_counts_count_documents_once_and_links_each_time(workers, files):
    docs = workers.createDataFrame([(1, "the the the"), (2, "the"), (None, "the"), (4, None)], "doc_id long, text string").repartition(2)
    counts = pair_counts(indexed_blocks(docs, *files)).collect()
    assert [(r.documents, r.links) for r in counts] == [(3, 5)]


def test_empty_table(workers, files):
    assert align_tokenizers(workers.createDataFrame([], "doc_id long, text string"), *files).count() == 0
