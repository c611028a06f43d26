"""Find and mask personal data by anchor expansion.

One Aho-Corasick pass finds anchors: at-signs, scheme separators, plus signs,
digits and the names of identifiers. A small parser per kind expands from its
anchor to the full span and checks it. Offsets are code points, ends exclusive.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

Span = tuple[str, int, int]

#: The order in which kinds are listed. The first four are always the same; the others need a cue beside them.
KINDS = ("email", "ip", "card", "phone", "login", "secret", "iban")

CUES = ("token", "secret", "password", "api_key", "apikey", "iban")

MAIL_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP_RUN, DOTTED = re.compile(r"[0-9.]+"), re.compile(r"[0-9]++(?:\.[0-9]++)*+")
CARD_RUN, CARD = re.compile(r"[\x200-9-]+"), re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/@:?#]+:[^\s/@?#]+(?=@)")
SECRET = re.compile(r"[\"']?[\x20]{0,3}[:=][\x20]{0,3}[\"']?([A-Za-z0-9+/_.~=-]{16,})")
IBAN = re.compile(r"[:\x20]{0,3}([A-Z]{2}[0-9]{2}(?:[\x20]?[A-Z0-9]){11,30})")


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Check a card number's last digit."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_card(text: str) -> bool:
    return 16 <= len(digits := _digits(text)) <= 19 and passes_luhn(digits)


def _cards(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    return (match.span() for match in CARD.finditer(text, start, end) if _is_card(match[0]))


def _ips(text: str, start: int, end: int) -> Iterator[tuple[int, int]]:
    """Take the numbers of each dotted row four by four. Leading zeros don't count."""
    for row in DOTTED.finditer(text, start, end):
        first, parts = row.start(), row[0].split(".")
        for place in range(0, len(parts) - 3, 4):
            four = parts[place : place + 4]
            last = first + sum(map(len, four)) + 3
            if all(len(digits) <= 3 and int(digits or 0) <= 255 for digits in (part.lstrip("0") for part in four)):
                yield first, last
            first = last + 1


def _is_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


@lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in ("@", "+", "://"):
        found.add_word(mark, mark)
    for digit in "0123456789":
        found.add_word(digit, "0")
    for cue in CUES:
        for form in {cue, cue.upper(), cue.capitalize()}:
            found.add_word(form, cue)
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """All spans of a text, by kind as listed in KINDS and then by start."""
    spans: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int) -> None:
        spans[kind].append((kind, start, end))
        done[kind] = end

    def of_run(kind: str, at: int, run: re.Pattern, within: Callable[[str, int, int], Iterator[tuple[int, int]]]) -> None:
        if at >= done[kind]:
            end = run.match(text, at).end()
            for span in within(text, at, end):
                add(kind, *span)
            done[kind] = end

    for last, anchor in _anchors().iter(text):
        if anchor == "0":
            of_run("ip", last, IP_RUN, _ips)
            of_run("card", last, CARD_RUN, _cards)
        elif anchor == "@":
            start = last
            while start > done["email"] and text[start - 1] in MAIL_NAME:
                start -= 1
            if start < last and (host := MAIL_HOST.match(text, last + 1)):
                add("email", start, host.end())
        elif anchor == "+":
            if (match := PHONE.match(text, last)) and 8 <= len(_digits(match[0])) <= 15:
                add("phone", *match.span())
        elif anchor == "://":
            if match := LOGIN.match(text, last + 1):
                add("login", *match.span())
        elif anchor == "iban":
            if (match := IBAN.match(text, last + 1)) and match.start(1) >= done["iban"] and _is_iban(match[1]):
                add("iban", *match.span(1))
        elif (match := SECRET.match(text, last + 1)) and match.start(1) >= done["secret"]:
            add("secret", *match.span(1))
    return [span for kind in KINDS for span in spans[kind]]


def masked(text: str, spans: list[Span]) -> str:
    """Replace each run of overlapping spans by the name of its first one's kind, as [EMAIL]."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda x: (x[1], -x[2])):
        if start >= at:
            parts += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def personal_spans(docs: DataFrame) -> DataFrame:
    """Return doc_id and spans (kind, start, end) of each row; null and empty texts have none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), x, strict=True)) for x in find_spans(t.as_py() or "")] for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(spans, _SPANS)], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(find, T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("spans", SPANS)]))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace personal data in `text` by the names of its kinds; null texts and all other columns stay as they are."""

    @F.pandas_udf("string")
    def mask(texts):
        return texts.map(lambda t: None if t is None else masked(t, found) if (found := find_spans(t)) else t)

    return docs.withColumn("text", mask("text"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their spans, and all spans."""

    def listed(spans) -> F.Column:
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def of(*kinds: str):
        return F.filter("spans", lambda x: x["kind"].isin(*kinds))

    base = KINDS[:4]
    return personal_spans(spark.read.parquet(f"{tables_dir}/documents.parquet")).select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(listed(of(*base)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
