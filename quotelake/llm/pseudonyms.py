"""Format-preserving pseudonyms for personal data, in SQL functions only.

Card numbers, phone numbers, identity numbers, network addresses and dates that
pass validation are mapped to others of the same format by a keyed Feistel
permutation; e-mail addresses and access tokens get keyed digests. Equal values
get equal pseudonyms in every document, so links between documents survive.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Country codes; those not listed by their first digits have three.
_COUNTRY = r"\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
#: One more digit of a phone number, with what may stand before it.
_NEXT = r"(?:\)?[ .\-/]?\(?[0-9])"
_PHONES = [
    # Countries whose numbers all have one length, then all others.
    rf"\+1{_NEXT}{{10}}",
    rf"\+3[34]{_NEXT}{{9}}",
    rf"\+44{_NEXT}{{10}}",
    rf"\+[1-9]{_NEXT}{{7,14}}",
    r"(?:\([0-9]{2,4}\)|[0-9]{3})[ .\-]?[0-9]{3}[ .\-][0-9]{4}",
    # National numbers with a leading zero: in pairs or unseparated, and after an area code.
    r"0[1-9](?:[ .\-]?[0-9]{2}){4}",
    r"\(?0[1-9][0-9]{1,3}\)?[ /\-][0-9]{3,8}(?:[ \-][0-9]{2,5}){0,2}",
    r"[6-9][0-9]{2}(?: [0-9]{2}){3}",
]
#: What may hold personal data, by kind; a value must also pass its kind's validation.
#: Addresses and tokens start only where a run of their characters does, so that long runs are read once.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+",
    "token": r"(?<![A-Za-z0-9_\-])(?=[A-Za-z_\-]*[0-9])(?=[0-9_\-]*[A-Za-z])[A-Za-z0-9_\-]{24,}(?![A-Za-z0-9])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "date": r"(?<![0-9\-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9\-])|(?<![0-9./\-])[0-9]{1,2}(?:/[0-9]{1,2}/|\.[0-9]{1,2}\.|-[0-9]{1,2}-)[0-9]{4}(?![./\-]?[0-9])",
    "identity": r"(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-])",
    "phone": rf"(?<![0-9A-Za-z])(?:{'|'.join(_PHONES)})(?![0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ \-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[47][0-9]{2}(?: [0-9]{6} |-[0-9]{6}-)[0-9]{5})(?![0-9])",
}
_ANY = "|".join(PATTERNS.values()).replace(r"\1", r"[ \-]").replace(r"([ \-])", r"[ \-]")
ROUNDS = 10
KEY_CONF = "quotelake.pseudonym.key"
#: Days of 400 years from 1800 on, as the product of the two halves of a date's permutation.
_DAYS, _DAY_HALVES = 146_097, (189, 773)


def _keyed(key: str, *parts: Column) -> Column:
    """A number below 2^60 from a keyed digest."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """Permute pairs of numbers below the two sizes; returns a struct (l, r)."""
    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))

    def turn(s: Column, i: Column) -> Column:
        l = F.when(i % 2 == 0, F.pmod(s["l"] + _keyed(key, i, left_size, s["r"]), left_size)).otherwise(s["l"])
        r = F.when(i % 2 == 1, F.pmod(s["r"] + _keyed(key, i, right_size, s["l"]), right_size)).otherwise(s["r"])
        return F.struct(l.cast("long").alias("l"), r.cast("long").alias("r"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permute_digits(digits: Column, key: str) -> Column:
    """Permute strings of 2 to 19 digits among those of the same length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    power = lambda k: F.round(F.pow(F.lit(10.0), k)).cast("long")
    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, n), power(half), power(n - half), key)
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, F.lit("0")), F.lpad(p["r"].cast("string"), n - half, F.lit("0"))))[0]


def check_digit(body: Column) -> Column:
    """The Luhn digit that completes a string of digits."""
    doubled = F.transform(F.split(F.reverse(body), ""), lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2).otherwise(c.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda s, d: s + F.when(d > 9, d - 9).otherwise(d))
    return F.pmod(10 - total % 10, F.lit(10)).cast("string")


def _in_place(value: Column, digits: Column) -> Column:
    """Put new digits where the old ones stood."""
    start = F.struct(F.lit(1).alias("i"), F.lit("").alias("out"))

    def step(s: Column, c: Column) -> Column:
        is_digit = c.rlike("^[0-9]$")
        return F.struct(F.when(is_digit, s["i"] + 1).otherwise(s["i"]).alias("i"), F.concat(s["out"], F.when(is_digit, F.substring(digits, s["i"], F.lit(1))).otherwise(c)).alias("out"))

    return F.aggregate(F.split(value, ""), start, step, lambda s: s["out"])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; null if it fails its validation."""
    kind = lambda name: value.rlike(f"^(?:{PATTERNS[name]})$")
    digits = F.regexp_replace(value, "[^0-9]", "")
    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new_body = permute_digits(body, key + "card")
    card = F.when(F.substring(digits, -1, 1) == check_digit(body), _in_place(value, F.transform(F.array(new_body), lambda b: F.concat(b, check_digit(b)))[0]))
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    pair = feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key + "address")
    quad = F.transform(F.array(pair), lambda p: F.concat_ws(".", F.floor(p["l"] / 256), p["l"] % 256, F.floor(p["r"] / 256), p["r"] % 256))[0]
    address = F.when(F.array_max(octets) < 256, quad)
    # Day first, or month first where only that is a date.
    parts = F.split(value, r"[./\-]")
    iso, month_first = F.length(parts[0]) == 4, parts[1].cast("int") > 12
    two = lambda part: F.lpad(part, 2, "0")
    written = F.when(iso, value).when(month_first, F.concat_ws("-", parts[2], two(parts[0]), two(parts[1]))).otherwise(F.concat_ws("-", parts[2], two(parts[1]), two(parts[0])))
    day = F.datediff(F.try_to_timestamp(written, F.lit("yyyy-MM-dd")).cast("date"), F.lit("1800-01-01").cast("date"))
    moved = feistel(F.floor(day / _DAY_HALVES[1]), day % _DAY_HALVES[1], F.lit(_DAY_HALVES[0]), F.lit(_DAY_HALVES[1]), key + "date")

    def in_layout(new: Column) -> Column:
        short = F.length(value) < 10
        y, m, d = F.substring(new, 1, 4), *[F.when(short, F.regexp_replace(x, "^0", "")).otherwise(x) for x in (F.substring(new, 6, 2), F.substring(new, 9, 2))]
        mark = F.substring(value, F.length(value) - 4, F.lit(1))
        return F.when(iso, new).when(month_first, F.concat(m, mark, d, mark, y)).otherwise(F.concat(d, mark, m, mark, y))

    new_day = F.transform(F.array(moved), lambda p: in_layout(F.date_add(F.lit("1800-01-01").cast("date"), (p["l"] * _DAY_HALVES[1] + p["r"]).cast("int")).cast("string")))[0]
    date = F.when((day >= 0) & (day < _DAYS), new_day)
    # A country code stays, so that the number remains one of its country.
    code = F.regexp_extract(value, f"^({_COUNTRY})", 1)
    national = F.substring(value, F.length(code) + 1, F.length(value))
    new_number = F.concat(code, _in_place(national, permute_digits(F.regexp_replace(national, "[^0-9]", ""), key + "phone")))
    phone = F.when(F.length(digits).between(8, 15), new_number)
    email = F.concat(F.lit("user"), F.lpad(F.pmod(_keyed(key + "email", F.lower(value)), F.lit(10**15)).cast("string"), 15, "0"), F.lit("@mail.invalid"))
    # One digest for every 128 characters.
    digest = lambda i: F.sha2(F.concat(F.lit(key + "token"), F.when(i > 0, i.cast("string")).otherwise(""), value), 512)
    token = F.substring(F.array_join(F.transform(F.sequence(F.lit(0), F.floor((F.length(value) - 1) / 128).cast("int")), digest), ""), F.lit(1), F.length(value))
    return (
        F.when(kind("email"), email)
        .when(kind("address"), address)
        .when(kind("date"), date)
        .when(kind("identity"), _in_place(value, permute_digits(digits, key + "identity")))
        .when(kind("phone"), phone)
        .when(kind("card"), card)
        .when(kind("token"), token)
    )


def secret_key(spark: SparkSession) -> str:
    """The key of all pseudonyms: the setting ``quotelake.pseudonym.key``, or a fresh one for this session.

    Set it to a secret of your own to get equal pseudonyms in later sessions.
    """
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_CONF, key)
    return key


def pseudonymise(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """Replace personal data in every whole text; all other columns stay.

    ``count_col`` is added (or replaced) with the number of values replaced.
    Null and empty texts stay as they are; values that fail validation, such as
    card numbers with a wrong check digit, are left alone.
    """
    text = F.col(text_col)
    # Most texts hold no digit and no address sign, and skip all of this.
    hits = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(f"({_ANY})"), F.lit(1)))
    found = docs.withColumn("_hits", hits)
    found = found.withColumn("_new", F.when(F.size("_hits") > 0, F.transform("_hits", lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))))
    whole = F.array_join(F.zip_with(F.split(text, _ANY), "_new", lambda gap, v: F.concat(gap, F.coalesce(v["new"], v["old"], F.lit("")))), "")
    return found.withColumns(
        {
            text_col: F.when(F.col("_new").isNotNull(), whole).otherwise(text),
            count_col: F.coalesce(F.size(F.filter("_new", lambda v: v["new"].isNotNull())), F.lit(0)).cast("long"),
        }
    ).drop("_hits", "_new")
