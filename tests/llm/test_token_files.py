"""Block files of token ids: the code itself, and exact round trips."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from vellum.config import fresh_work_path
from vellum.llm.staging import Staging
from vellum.llm.token_files import END_ID, TOKENIZER_FILE, HuffmanCode, code_lengths, read_token_files, token_blocks, write_token_files


def test_code_lengths_are_least_and_limited():
    assert code_lengths(np.array([1, 1, 2, 4, 0]), 8).tolist() == [3, 3, 2, 1, 0]
    steep = np.array([2**k for k in range(12)])
    lengths = code_lengths(steep, 5)
    assert lengths.max() <= 5 and sum(2.0 ** -int(x) for x in lengths) == 1
    assert code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_block_round_trip():
    rng = np.random.default_rng(3)
    for n, symbols in ((0, 5), (1, 1), (127, 3), (128, 40), (5000, 3000)):
        ids = (rng.pareto(1, n).astype(np.int64) % symbols).astype(np.uint16)
        code = HuffmanCode(code_lengths(np.bincount(ids, minlength=symbols)))
        bits, checkpoints = code.encode(ids)
        assert code.decode(bits, checkpoints, n).tolist() == ids.tolist()


def test_files_return_every_document_in_order(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    texts = ["It's # fine", "", None, "été 12 <|endoftext|>  x", "word " * 3000, "same", "same"]
    keys = [5, 3, 9, 1, 2, 7, 7]
    rows = list(zip(keys, texts, strict=True))
    random.Random(1).shuffle(rows)
    stages = Staging(spark, "test-blocks")
    blocks = stages.save(token_blocks(spark.createDataFrame(rows, "doc_id long, text string"), definition))
    path = fresh_work_path(spark, "test-token-files")
    write_token_files(blocks, path)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.key for r in found] == sorted(keys)
    begin = 0
    expected = dict(zip(keys, texts, strict=True))
    for row in found:
        ids = library.encode(expected[row.key] or "", add_special_tokens=False).ids + [END_ID]
        assert (row.start, row.token_ids) == (begin, ids)
        begin += len(ids)


def test_files_of_an_empty_table(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        blocks = Staging(spark, "test-blocks").save(token_blocks(spark.createDataFrame([], "doc_id long, text string"), f.read()))
    path = fresh_work_path(spark, "test-token-files")
    write_token_files(blocks, path)
    assert read_token_files(spark, path).count() == 0
