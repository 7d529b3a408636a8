"""Personal data: all addresses, numbers and accounts here are made up for the test."""

import random
import re

from vellum.llm.personal_data import find_personal_data, luhn, mod_97, personal_data_query, spans_of

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain(text: str) -> list[tuple[str, int, int]]:
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub(r"[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else 0, "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@x.org", ".", "-", " ", "+", "(5", ")", "1", "07", "255", "256", ".3", "4111 1111-1111 1111", "+49 30 1234567", "é"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert [s[:3] for s in spans_of(text) if s[0] in PATTERNS] == plain(text), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod_97("DE89370400440532013000") and not mod_97("DE89370400440532013001")
    assert [s[0] for s in spans_of("IBAN DE89 3704 0044 0532 0130 00.")] == ["iban"]
    assert spans_of("part 123-45-6789") == []
    assert [s[0] for s in spans_of("social security 123-45-6789")] == ["national_id"]
    assert spans_of("call +1 (555) 123-4567")[0][3] > spans_of("+1 (555) 123-4567")[0][3]


def test_masking_and_odd_texts(spark):
    texts = ["mail a@b.org or +1 (555) 123-4567!", None, "", "7" * 200_000, "a" * 200_000 + "@b.c", "é a@b.org"]
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    found = {r.doc_id: r for r in find_personal_data(df, mask=True).collect()}
    assert found[0].text == "mail [EMAIL] or [PHONE]!"
    assert found[1].text is None and found[1].spans == [] and found[2].spans == [] and found[3].spans == []
    assert found[4].text == "[EMAIL]" and (found[5].spans[0]["start"], found[5].spans[0]["end"]) == (2, 9)
    assert find_personal_data(df.where("false")).count() == 0


def test_query_over_a_written_table(spark, tmp_path):
    spark.createDataFrame([(1, "a@b.org"), (2, None)], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    one, two = personal_data_query(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert (one.n_email, one.n_ip, one.spans) == (1, 0, "email:0:7")
    assert two.spans == "" and two.base_sha256.startswith("e3b0c442")
