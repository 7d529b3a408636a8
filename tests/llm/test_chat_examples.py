"""Chat examples read back; all turns are made up for the test."""

import hashlib
from itertools import product

from vellum.llm.chat_examples import chat_examples, describe_examples, escape, parse, unescape


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escaping_is_reversible():
    for parts in product(["<", "|", "\\", "x", "<|end|>"], repeat=5):
        text = "".join(parts)
        assert unescape(escape(text)) == text and "<|" not in escape(text)


def test_one_example_for_each_assistant_turn(spark):
    rows = [
        (1, 0, "user", "hi <|end|>"), (1, 1, "assistant", "<|turn|>a<|text|>é"), (1, 2, "user", None), (1, 3, "assistant", "bye<"), (1, 4, "user", "wait"),
        (2, 1, None, "b"), (2, 0, "system", "a"), (3, 0, "assistant", ""), (None, 0, "assistant", "x"), (None, 1, "user", "x"), (4, 0, "user", "same"), (4, 0, "user", "same"),
    ]
    df = spark.createDataFrame([(*r, 1) for r in rows], "conv_id long, turn long, role string, text string, example int")
    examples = chat_examples(df).orderBy("conv_id", "example").collect()
    first = [e for e in examples if e.conv_id == 1]
    assert [unescape(e.formatted[e.loss_start : e.loss_end]) for e in first] == ["<|turn|>a<|text|>é", "bye<", ""]
    assert parse(first[1].formatted) == [("user", "hi <|end|>"), ("assistant", "<|turn|>a<|text|>é"), ("user", ""), ("assistant", "bye<")]
    found = {r.conv_id: r for r in describe_examples(chat_examples(df)).collect()}
    assert set(found) == {1, 2, 3, 4}
    assert sorted(parse(e.formatted) for e in examples if e.conv_id is None) == [[("assistant", "x")], [("user", "x")]]
    one = found[1]
    assert (one.n_turns, one.loss_chars, one.loss_sha256) == (5, 22, sha("<|turn|>a<|text|>ébye<"))
    assert one.turns_sha256 == sha("user\nhi <|end|>\nassistant\n<|turn|>a<|text|>é\nuser\n\nassistant\nbye<\nuser\nwait\n")
    assert one.formatted_chars == sum(len(e.formatted) for e in first)
    assert found[2].turns_sha256 == sha("system\na\n\nb\n") and found[4].n_turns == 2 and found[3].loss_chars == 0
    assert describe_examples(chat_examples(df.where("false"))).count() == 0
