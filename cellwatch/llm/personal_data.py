"""Personal data found from anchors and removed from texts.

One Aho-Corasick pass over a text stops only at characters and words that
personal data can't do without: an at-sign, a plus, a digit, a scheme, a cue such
as ``password``. From there small parsers expand to the boundaries and validate.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
SPAN_TYPE = "array<struct<kind:string,start:int,end:int>>"

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP_RUN, IP = re.compile(r"[0-9.]+"), re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_RUN, CARD = re.compile(r"[0-9\x20-]+"), re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")
# Cues in lower case and what follows them; the value to hide is group 1. The pattern says whether case matters.
CUES = {
    "://": ("login", re.compile(r"://([^\s/@:]+:[^\s/@]+)@")),
    "password": ("secret", re.compile(r"""(?i:password)["']?\s{0,3}[=:]\s{0,3}["']?([^\s"']{6,})""")),
    "token": ("secret", re.compile(r"""(?i:token)["']?\s{0,3}[=:]\s{0,3}["']?([^\s"']{6,})""")),
    "akia": ("account", re.compile(r"(?<![A-Za-z0-9])(AKIA[A-Z0-9]{16})(?![A-Za-z0-9])")),
    "iban": ("account", re.compile(r"(?i:iban):?\s?([A-Z]{2}[0-9]{2}(?:\s?[A-Z0-9]{1,4}){3,8})(?![A-Za-z0-9])")),
}


@cache
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for mark in ("@", "+", *"0123456789", *CUES):
        found.add_word(mark, mark)
    found.make_automaton()
    return found


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_ip(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def _is_card(text: str) -> bool:
    digits = NOT_DIGIT.sub("", text)
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _iban_end(text: str, start: int, end: int) -> int:
    """Where the account number that starts a run of capitals and digits ends: at the word up to which its checksum fits.

    The whole run counts if it fits nowhere, as with a mistyped number.
    """
    value, last = "", end
    for word in re.finditer(r"[A-Z0-9]+", text[start:end]):
        value += word[0]
        if 15 <= len(value) <= 34 and int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1:
            last = start + word.end()
    return last


def find_spans(text: str | None) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of personal data in a text, in code points, by kind then start.

    ``email``, ``ip``, ``card`` and ``phone`` are the leftmost, non-overlapping
    matches of their pattern that pass their check (parts at most 255; Luhn; 9 to
    15 digits); a match that fails is dropped, not retried shorter. ``login`` is
    the user and password in a URL, ``secret`` a value after a cue, ``account`` a
    cloud key id or an IBAN. A null or empty text has none. The time taken grows
    with the length of the text, whatever it holds.
    """
    if not text:
        return []
    found: dict[str, list[tuple[int, int]]] = {k: [] for k in (*BASE_KINDS, "login", "secret", "account")}
    email_end = ip_end = card_end = secret_end = 0
    # Bytes lower only A to Z, so every character keeps its place.
    lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
    for last, mark in _anchors().iter(lowered):
        if mark == "@":
            start = last
            while start > email_end and text[start - 1] in LOCAL_CHARS:
                start -= 1
            if start < last and (m := DOMAIN.match(text, last)):
                found["email"].append((start, m.end()))
                email_end = m.end()
        elif mark == "+":
            if (m := PHONE.match(text, last)) and 9 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found["phone"].append(m.span())
        elif mark in CUES:
            kind, parser = CUES[mark]
            # A cue whose value would start inside an earlier secret adds nothing to it.
            if kind == "secret" and last + 2 < secret_end:
                continue
            if m := parser.match(text, last + 1 - len(mark)):
                start, end = m.span(1)
                if kind == "secret":
                    secret_end = end
                found[kind].append((start, _iban_end(text, start, end) if mark == "iban" else end))
        else:
            if last >= ip_end:
                ip_end = IP_RUN.match(text, last).end()
                found["ip"] += [m.span() for m in IP.finditer(text, last, ip_end) if _is_ip(m[0])]
            if last >= card_end:
                card_end = CARD_RUN.match(text, last).end()
                found["card"] += [m.span() for m in CARD.finditer(text, last, card_end) if _is_card(m[0])]
    return [(kind, start, end) for kind, spans in found.items() for start, end in spans]


def redact(text: str | None) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    spans = sorted((start, -end, kind) for kind, start, end in find_spans(text))
    if not spans:
        return text
    parts, done = [], 0
    for start, end, kind in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind}>"]
        done = max(done, -end)
    return "".join([*parts, text[done:]])


def personal_spans(text: Column) -> Column:
    """Column of the spans of :func:`find_spans`."""

    @F.arrow_udf(SPAN_TYPE)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([find_spans(t.as_py()) for t in texts], kind)

    return spans(text)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_personal_data(documents: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document.

    Returns doc_id, the number of spans of each base kind, the SHA-256 of the
    list of base spans, and the list of all spans; one row per row of
    ``documents``. Other columns are ignored.
    """
    found = documents.select("doc_id", personal_spans(F.col("text")).alias("found"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"),
    )


def remove_personal_data(documents: DataFrame) -> DataFrame:
    """``documents`` with personal data in ``text`` replaced by its kind; null texts stay null.

    ``n_chars``, if there, counts the new text. All other columns stay as they are.
    """

    @F.arrow_udf("string")
    def cleaned(texts: pa.Array) -> pa.Array:
        return pa.array([redact(t.as_py()) for t in texts], pa.string())

    out = documents.withColumn("text", cleaned("text"))
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        out = out.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(kind)))
    return out
