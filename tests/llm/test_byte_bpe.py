"""Byte-level BPE against the tiktoken library and the published split pattern."""

import os
import random

import numpy as np
import regex
import tiktoken

from vellum.llm.byte_bpe import RANKS_FILE, ByteBPE, decode_ids, encode_texts, id_text, read_ranks
from vellum.llm.pieces import split

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks() -> bytes:
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


def random_texts(n: int) -> list[str]:
    """Texts made up for the test from pieces on which the pattern branches."""
    rng = random.Random(5)
    parts = ["'s", "'re", "'ll", "'v", "'", "''", " ", "  ", "\n", "\t ", " ", "a", "Zebra", "été", "中文", "12", "½", "!?", "🙂", "r", "e", "l", "\0"]
    return ["".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(n)]


def test_split_equals_the_pattern():
    texts = random_texts(4000)
    offsets = np.cumsum([0, *map(len, texts)])
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    begins = set(split(codes, offsets).tolist())
    expected = {offsets[k] + m.start() for k, t in enumerate(texts) for m in regex.finditer(PATTERN, t)}
    assert begins == expected


def test_encoding_equals_tiktoken_and_decodes(spark):
    codec = ByteBPE(ranks())
    library = tiktoken.Encoding("made", pat_str=PATTERN, mergeable_ranks=codec.ranks, special_tokens={})
    texts = [*random_texts(300), "", None, "a" * 5000, "ab" * 3000 + "a", "<|endoftext|>", "same", "same"]
    df = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, decoded string")
    rows = decode_ids(encode_texts(df, ranks()), ranks()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.token_ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table_and_joined_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert encode_texts(empty, ranks()).count() == 0
    assert id_text(np.array([], np.int32)) == b""
    assert id_text(np.array([0, 50, 12345], np.int32)) == b"0,50,12345"
