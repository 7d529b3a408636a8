"""Personal data in texts: patterns propose, checksums confirm, context adjusts.

Emails, IP addresses, payment cards (Luhn) and phone numbers count wherever the
pattern and its check agree.  Bank accounts (IBAN, mod 97) and national numbers are
looked for as well; theirs and all other scores rise where a word nearby names the
kind, and those two kinds are reported from ``THRESHOLD`` on.

Positions are code points of the whole text, the end exclusive.  A null or empty
text has no spans.  Each kind is matched from left to right without overlaps; spans
of different kinds may overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vellum.llm.arrays import text_chunks

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "iban", "national_id")
THRESHOLD = 0.5
NEARBY = 48

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# Possessive repeats and the look-behind leave the matches as they are and keep long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
_NATIONAL = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Score without context, and the words that raise it.
_CONTEXT = {
    "email": (0.9, re.compile(r"\b(?:e-?mail|contact|correo|courriel)\b", re.I)),
    "ip": (0.6, re.compile(r"\b(?:ip|address|server|host|adresse)\b", re.I)),
    "card": (0.8, re.compile(r"\b(?:card|visa|credit|karte|carte|tarjeta)\b", re.I)),
    "phone": (0.7, re.compile(r"\b(?:phone|call|tel|mobile|telefon|fax)\b", re.I)),
    "iban": (0.8, re.compile(r"\b(?:iban|account|bank|konto|compte|cuenta)\b", re.I)),
    "national_id": (0.3, re.compile(r"\b(?:ssn|social|security|identity|id)\b", re.I)),
}


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(iban: str) -> bool:
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        domain = _DOMAIN.match(text, at)
        start = free + len(text[free:at].rstrip(_LOCAL))
        free = at + 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed matches, by kind in the order of ``KINDS``, then by position."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    if not _DIGIT.search(text):
        return
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            yield "ip", *m.span()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13 and 13 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            yield "card", *m.span()
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_digits(m[0])) <= 15:
                yield "phone", *m.span()
    for m in _IBAN.finditer(text):
        if mod_97(m[0].replace(" ", "")):
            yield "iban", *m.span()
    for m in _NATIONAL.finditer(text):
        yield "national_id", *m.span()


def spans_of(text: str) -> list[tuple[str, int, int, float]]:
    """Kind, start, end and score of everything found in one text."""
    found = []
    for kind, start, end in _proposals(text):
        score, words = _CONTEXT[kind]
        if words.search(text, max(0, start - NEARBY), start) or words.search(text, end, end + NEARBY):
            score += (1 - score) / 2
        if kind in PATTERN_KINDS or score >= THRESHOLD:
            found.append((kind, start, end, score))
    return found


_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("score", T.DoubleType())]))
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def _mask(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    out, done = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if end > done:
            if start >= done:
                out += [text[done:start], f"[{kind.upper()}]"]
            done = end
    return "".join([*out, text[done:]])


def find_personal_data(docs: DataFrame, text: str = "text", into: str = "spans", mask: bool = False) -> DataFrame:
    """``docs`` with an array of spans; with ``mask``, the texts name the kind in their place."""
    kept = [f for f in docs.schema.fields if f.name != into]
    place = [f.name for f in kept].index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, end, _, _ in text_chunks(batch.column(text)):
                rows = batch.slice(row, end - row)
                texts = rows.column(text).to_pylist()
                spans = [spans_of(t or "") for t in texts]
                columns = list(rows.columns)
                if mask:
                    columns[place] = pa.array([_mask(t, s) if s else t for t, s in zip(texts, spans, strict=True)], columns[place].type)
                found = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in own] for own in spans]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _ARROW_SPANS)], names=[*rows.schema.names, into])

    schema = T.StructType([*kept, T.StructField(into, _SPANS)])
    return docs.select(*[f"`{f.name}`" for f in kept]).mapInArrow(run, schema)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kinds(kinds: tuple[str, ...]) -> Column:
    return F.filter("spans", lambda s: s["kind"].isin(*kinds))


def personal_data_query(spark: SparkSession, base: str) -> DataFrame:
    """Counts and positions of personal data in every document."""
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs).drop("text")
    counts = [F.size(_of_kinds((kind,))).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(_of_kinds(PATTERN_KINDS)).cast("binary"), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))
