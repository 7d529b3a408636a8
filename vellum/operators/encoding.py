"""Word-piece encoding, dynamic padding and vocabulary learning.

Greedy longest-match word-piece lookup is per-word imperative logic, so it
runs as a vectorised pandas UDF over Arrow batches, with the vocabulary
shipped once per executor as a broadcast variable.  Padding and vocabulary
learning are plain DataFrame work.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.config import checkpointed
from vellum.operators.enrich import fits_in_rows
from vellum.operators.ordering import global_index, rank_within_groups

# Special pieces and their ids in a word-piece vocabulary.
PAD, UNK, CLS, SEP, MASK = "[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]"
SPECIAL_IDS = {PAD: 0, UNK: 100, CLS: 101, SEP: 102, MASK: 103}
MAX_LENGTH = 512
MAX_WORD_CHARS = 100
MAX_VOCAB_ROWS = 2_000_000


def _is_punctuation(ch: str) -> bool:
    cp = ord(ch)
    if 33 <= cp <= 47 or 58 <= cp <= 64 or 91 <= cp <= 96 or 123 <= cp <= 126:
        return True
    return unicodedata.category(ch).startswith("P")


def basic_words(text: str) -> list[str]:
    """Lower-case, strip accents, split on white space and around punctuation."""
    text = unicodedata.normalize("NFD", text.lower())
    text = "".join(ch for ch in text if unicodedata.category(ch) != "Mn")
    words: list[str] = []
    for chunk in text.split():
        current = ""
        for ch in chunk:
            if _is_punctuation(ch):
                if current:
                    words.append(current)
                    current = ""
                words.append(ch)
            else:
                current += ch
        if current:
            words.append(current)
    return words


def word_pieces(word: str, vocab: dict[str, int], unk_id: int) -> list[int]:
    """Greedy longest-match-first pieces of one word; ``[UNK]`` when it cannot be covered."""
    if len(word) > MAX_WORD_CHARS:
        return [unk_id]
    ids: list[int] = []
    start = 0
    while start < len(word):
        end = len(word)
        found = None
        while start < end:
            piece = word[start:end] if start == 0 else "##" + word[start:end]
            if piece in vocab:
                found = vocab[piece]
                break
            end -= 1
        if found is None:
            return [unk_id]
        ids.append(found)
        start = end
    return ids


def encode_text(text: str, vocab: dict[str, int], max_length: int = MAX_LENGTH, cache: dict | None = None) -> list[int]:
    """``[CLS]`` + word-piece ids + ``[SEP]``, cut to ``max_length`` with ``[SEP]`` last.

    ``cache`` keeps the pieces of each white-space separated part for further texts.
    """
    unk, cls, sep = vocab.get(UNK, SPECIAL_IDS[UNK]), vocab.get(CLS, SPECIAL_IDS[CLS]), vocab.get(SEP, SPECIAL_IDS[SEP])
    ids = [cls]
    cache = {} if cache is None else cache
    for chunk in text.split():
        if chunk not in cache:
            cache[chunk] = [piece for w in basic_words(chunk) for piece in word_pieces(w, vocab, unk)]
        ids.extend(cache[chunk])
        if len(ids) >= max_length:
            break
    ids = ids[: max_length - 1]
    ids.append(sep)
    return ids


def vocab_dict(vocab: DataFrame) -> dict[str, int]:
    """The word-piece vocabulary as a dict, after checking that it is bounded."""
    if not fits_in_rows(vocab, MAX_VOCAB_ROWS):
        raise ValueError(f"vocabulary larger than {MAX_VOCAB_ROWS} pieces")
    return {r["piece"]: int(r["id"]) for r in vocab.select("piece", "id").collect()}


def subword_encode(docs: DataFrame, vocab: DataFrame, text_col: str = "clean_text", max_length: int = MAX_LENGTH) -> DataFrame:
    """Add ``input_ids`` and ``attention_mask`` (null for null text)."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocab_dict(vocab))

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def encode(texts: pd.Series) -> pd.Series:
        table = shared.value
        cache: dict = {}
        return texts.map(lambda t: None if t is None else encode_text(t, table, max_length, cache))

    with_ids = docs.withColumn("input_ids", encode(F.col(text_col)))
    mask = F.when(F.col("input_ids").isNotNull(), F.array_repeat(F.lit(1), F.size("input_ids")))
    return with_ids.withColumn("attention_mask", mask)


def pad_batches(encoded: DataFrame, batch_size: int = 8, order_col: str = "review_id", within: str | None = None) -> DataFrame:
    """Group rows into batches of ``batch_size`` and pad each to its longest sequence.

    Rows are numbered densely in ``order_col`` order (a balanced global
    sort), so every batch but the last is full.  Padding uses id 0 and mask 0.
    With ``within``, no batch mixes values of that column, each value has its
    own batches from 0, and at most one of them is not full.
    """
    # stored first: the filter and the sort, which reads its input twice, would each encode again
    rows = checkpointed(encoded).where(F.col("input_ids").isNotNull())
    if within:
        indexed = rank_within_groups(rows, within, [F.col(order_col)], "_i").withColumn("_i", F.col("_i") - 1)
    else:
        indexed = global_index(rows, [F.col(order_col)], "_i")
    batched = indexed.withColumn("batch_id", F.floor(F.col("_i") / batch_size).cast("long"))
    longest = F.max(F.size("input_ids")).over(Window.partitionBy("batch_id", *([within] if within else [])))
    staged = batched.withColumn("_len", longest).withColumn("_pad", F.col("_len") - F.size("input_ids"))
    ids = F.concat("input_ids", F.array_repeat(F.lit(0), F.col("_pad")))
    mask = F.concat("attention_mask", F.array_repeat(F.lit(0), F.col("_pad")))
    cols = [c for c in encoded.columns if c not in ("input_ids", "attention_mask")]
    return staged.select(*cols, "batch_id", ids.alias("input_ids"), mask.alias("attention_mask"))


def build_vocab(corpus: DataFrame, size: int = 8000, text_col: str = "clean_text") -> DataFrame:
    """Learn a word-piece vocabulary of ``size`` pieces from a cleaned corpus.

    Words are counted (map-side combined); every prefix of a word and every
    later substring (as a ``##`` continuation piece) scores the word's count.
    All single characters are kept so any word can be covered; the remaining
    places go to the highest-scoring pieces (ties by piece).  Special pieces
    take their usual ids and the rest are numbered from 104 by score.  Words
    of more than ``MAX_WORD_CHARS`` are always encoded as unknown, so they
    have no pieces.
    """
    words = corpus.select(F.explode(F.split(F.col(text_col), " ")).alias("w")).where(F.length("w").between(1, MAX_WORD_CHARS))
    counts = checkpointed(words.groupBy("w").agg(F.count(F.lit(1)).alias("n")))
    starts = F.sequence(F.lit(1), F.length("w"))
    spans = counts.select("w", "n", F.explode(starts).alias("s"))
    spans = spans.select("w", "n", "s", F.explode(F.sequence(F.lit(1), F.length("w") - F.col("s") + 1)).alias("l"))
    piece = F.when(F.col("s") == 1, F.substring("w", F.col("s"), F.col("l"))).otherwise(
        F.concat(F.lit("##"), F.substring("w", F.col("s"), F.col("l")))
    )
    scored = spans.select(piece.alias("piece"), "n", "l").groupBy("piece").agg(F.sum("n").alias("score"), F.first("l").alias("l"))
    singles = scored.where(F.col("l") == 1)
    rest_size = max(size - len(SPECIAL_IDS) - singles.count(), 0)
    multi = scored.where(F.col("l") > 1).orderBy(F.desc("score"), F.asc("piece")).limit(rest_size)
    chosen = singles.unionByName(multi)
    numbered = chosen.withColumn("id", (F.row_number().over(Window.orderBy(F.desc("score"), F.asc("piece"))) + 103).cast("int"))
    specials = corpus.sparkSession.createDataFrame([(p, i) for p, i in SPECIAL_IDS.items()], "piece string, id int")
    return specials.unionByName(numbered.select("piece", "id"))
