"""Personal data in text: patterns propose spans, checksums confirm them, context words adjust the score.

All of it is built from Spark's own functions. A text is split at the
matches of a pattern, and the lengths of the pieces between them give the positions.
The patterns only start where a run of their characters starts and don't
backtrack into it, so a long run costs time in proportion to its length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from furrow.llm.frames import fresh_names

#: In the order of their ranks, which break ties between spans with the same start.
KINDS = ("email", "ip", "card", "phone", "iban")
BASE_KINDS = KINDS[:4]

EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){11}[0-9])[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Countries by the length of their account codes.
CODE_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
_OF_LENGTH = "|".join(
    f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + f" ?[A-Z0-9]{{{n % 4}}}" * (n % 4 > 0) for n, c in CODE_LENGTHS.items())
#: A code ends at its country's length, so that a word after it isn't taken in. Other countries and lengths take what fits.
IBAN = rf"(?<![A-Za-z0-9])(?:(?:{_OF_LENGTH})(?![A-Za-z0-9])|[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9]))"

#: Words close before a span that speak for a kind, and words that speak against personal data.
CONTEXT = {
    "email": "e?mail|contact|write", "ip": "ip|address|host|hostname|login", "card": "card|visa|credit|payment|pay",
    "phone": "(?:tele|cell)?phone|tel|telefon|call|mobile|fax", "iban": "iban|account|bank|(?:bank)?konto|kontonummer|bankverbindung|compte|cuenta",
}
AGAINST = "order|invoice|version|serial|isbn|part|sample"
NEAR = 40


def _word(words: str) -> str:
    """Any of the words as a whole, or its plural, after another character."""
    return rf"[^\p{{L}}\p{{N}}](?:{words})(?:e?s)?(?![\p{{L}}\p{{N}}])"


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if the digits pass the Luhn check."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    numbers = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 1, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return F.aggregate(numbers, F.lit(0), lambda s, x: s + F.coalesce(x, F.lit(0))) % 10 == 0


def mod97(code: Column) -> Column:
    """True if an account code passes the mod-97 check: first four characters last, letters as 10 to 35, rest 1."""
    moved = F.concat(F.substr(code, F.lit(5)), F.substr(code, F.lit(1), F.lit(4)))
    value = lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
    step = lambda s, c: F.when(c == "", s).otherwise((s * F.when(value(c) > 9, 100).otherwise(10) + value(c)) % 97)
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda s, c: step(s, c).cast("int")) == 1


def _confirmed(kind: str, found: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(found, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(found)).between(12, 19) & luhn(_digits(found))
    if kind == "phone":
        return F.length(_digits(found)).between(9, 15)
    if kind == "iban":
        return F.length(F.replace(found, F.lit(" "), F.lit(""))).between(15, 34) & mod97(F.replace(found, F.lit(" "), F.lit("")))
    return F.lit(True)


def _spans(text: Column, kind: str, pattern: str) -> Column:
    """Confirmed matches as (start, rank, end, score), in code points with ``end`` exclusive."""
    rank = KINDS.index(kind)
    # The checksum of an account code outweighs a word nearby, but not one that names the code itself.
    against = _word(AGAINST) + (r"[^\p{L}\p{N}]*$" if kind == "iban" else "")
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,score:double>>")
    pairs = F.zip_with(F.split(text, pattern), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda piece, found: F.struct(piece.alias("piece"), found.alias("found")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["piece"])
        end = start + F.length(pair["found"])
        before = F.lower(F.right(F.concat(F.lit(" "), pair["piece"]), F.lit(NEAR + 1)))
        score = F.lit(0.6) + F.when(before.rlike(_word(CONTEXT[kind])), 0.3).otherwise(0.0) - F.when(before.rlike(against), 0.3).otherwise(0.0)
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), score.alias("score"))
        good = pair["found"].isNotNull() & _confirmed(kind, pair["found"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"), F.when(good, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    state = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, state, add, lambda s: s["spans"])).otherwise(empty)


def find_pii(docs: DataFrame, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Every column of ``docs`` plus ``pii`` (renamed if taken): an array of (start, rank, end, score).

    ``rank`` is the place of the kind in ``KINDS``. Emails, addresses, cards and phone
    numbers always stay, whatever their score; account codes need
    ``least_score``, so a word against them directly before drops them, as in "invoice" and then the code. Spans are ordered by start, then kind, and different kinds
    may overlap. Null and empty texts have none; equal rows get equal spans.
    """
    name, *found = fresh_names(docs, "pii", *[f"found_{k}" for k in KINDS])
    patterns = dict(zip(KINDS, (EMAIL, IP, CARD, PHONE, IBAN)))
    body = F.coalesce(F.col(text), F.lit(""))
    spotted = docs.withColumns({f: _spans(body, k, patterns[k]) for f, k in zip(found, KINDS)})
    kept = lambda s: (s["rank"] < len(BASE_KINDS)) | (s["score"] >= least_score)
    return spotted.withColumn(name, F.array_sort(F.filter(F.concat(*found), kept))).drop(*found)


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kinds, s["rank"] + 1), s["start"], s["end"])), ",")
