"""Replace personal data by pseudonyms of the same format, with built-in functions only.

Numbers and dates are permuted inside their own format by a keyed Feistel network: a
card number stays a number of that length that passes its check digit, a phone number
keeps its country code and punctuation, an address its four parts, a date stays a date.
Only valid ones are replaced: time stamps, book numbers and other long numbers stay. The
same value gets the same pseudonym in every document, different values get different ones,
and without the key the step can't be undone. Mail addresses and long hexadecimal keys,
which have no such domain, get a keyed digest in their place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
# Every run of characters is tried once and no group repeats without bound, so that no text, however odd, takes long
# or exhausts the stack. Host names have up to 127 labels of up to 63 characters.
EMAIL = (r"(?<![A-Za-z0-9._%+\-])[A-Za-z0-9._%+\-]++@"
         r"[A-Za-z0-9\-]{1,63}(?:\.[A-Za-z0-9\-]{1,63}){0,125}\.[A-Za-z]{2,63}")
IP = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)"
DATE = r"(?<![\d\-/.])(?:(?:19|20)\d\d-(?:0\d|1[0-2])-(?:[0-2]\d|3[01])|(?:[0-2]\d|3[01])\.(?:0\d|1[0-2])\.(?:19|20)\d\d)(?![\d]|[\-/.]\d)"
PHONE = r"(?<![\w+])\+[1-9](?:[ .\-]?\(?\d\)?){8,14}(?!\d)"
#: Country codes of phone numbers: one, two or three digits. A zero in brackets after them is only dialled inside the country.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d[ .\-]?\d[ .\-]?\d)(?:[ .\-]?\(0\))?"
CARD = r"(?<![\w])[2-6](?:[ \-]?\d){12,18}(?![\w])"
KEY = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![0-9A-Za-z])"
PATTERN = "|".join((EMAIL, IP, DATE, PHONE, CARD, KEY))
FIRST_DAY = dt.date(1900, 1, 1)
#: The days from 1900 to 2099 are 17 times 4297.
DAY_SIDES = (17, 4297)


def _drawn(key: str, kind: str, turn: Column, half: Column) -> Column:
    """A number below 2**48 that depends on the key and everything else given."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), turn, half), 256), 1, 12), 16, 10).cast("long")


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the pairs below the two sizes: in turn, one side moves by a keyed hash of the other."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def turn(state: Column, i: Column) -> Column:
        a, b = state["a"], state["b"]
        return F.when(i % 2 == 1, F.struct(F.pmod(a + _drawn(key, kind, i, b), left_size).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), F.pmod(b + _drawn(key, kind, i, a), right_size).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _power(n: Column) -> Column:
    return F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A digit string as another of the same length."""
    size = F.length(digits)
    cut = F.floor(size / 2).cast("int")
    both = permuted(F.substr(digits, F.lit(1), cut), F.substr(digits, cut + 1), _power(cut), _power(size - cut), key, kind)
    return F.transform(F.array(both), lambda s: F.concat(
        F.lpad(s["a"].cast("string"), cut, F.lit("0")), F.lpad(s["b"].cast("string"), size - cut, F.lit("0"))))[0]


def luhn_digit(body: Column) -> Column:
    """The check digit that makes ``body`` followed by it pass the Luhn test."""
    def worth(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.pmod(-F.aggregate(F.transform(F.split(F.reverse(body), r"(?<=\d)(?=\d)"), worth), F.lit(0), lambda a, b: a + b), F.lit(10))


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""
    before = lambda i: F.length(F.regexp_replace(F.substr(form, F.lit(1), i), r"\D", ""))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.when(
        F.substr(form, i, F.lit(1)).rlike(r"[0-9]"), F.substr(digits, before(i), F.lit(1))).otherwise(F.substr(form, i, F.lit(1)))), "")


def _card(found: Column, key: str) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)

    moved = F.transform(F.array(permuted_digits(body, key, "card")), lambda new: F.concat(new, luhn_digit(new).cast("string")))[0]
    return F.when(luhn_digit(body).cast("string") == F.right(digits, F.lit(1)), _refilled(found, moved)).otherwise(found)


def _phone(found: Column, key: str) -> Column:
    """The country code stays, so one number has one pseudonym however it is written."""
    code = F.regexp_extract(found, COUNTRY, 0)
    rest = F.substr(found, F.length(code) + 1)
    return F.concat(code, _refilled(rest, permuted_digits(F.regexp_replace(rest, r"\D", ""), key, "phone")))


def _address(found: Column, key: str) -> Column:
    part = lambda i: F.split(found, r"\.")[i].cast("int")
    size = F.lit(1 << 16)
    both = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, key, "address")
    return F.transform(F.array(both), lambda s: F.concat_ws(".", *[
        F.pmod(F.floor(s[side] / over), F.lit(256)).cast("string") for side in ("a", "b") for over in (256, 1)]))[0]


def _date(found: Column, key: str) -> Column:
    """Dates that no calendar has stay as they are."""
    form = F.when(F.contains(found, F.lit("-")), "yyyy-MM-dd").otherwise("dd.MM.yyyy")
    iso = F.when(F.contains(found, F.lit("-")), found).otherwise(F.concat_ws("-", F.right(found, F.lit(4)), F.substring(found, 4, 2), F.left(found, F.lit(2))))
    day = F.datediff(iso.try_cast("date"), F.lit(FIRST_DAY))
    few, many = DAY_SIDES
    both = permuted(F.floor(day / many), day % many, F.lit(few), F.lit(many), key, "date")
    moved = F.transform(F.array(both), lambda s: F.date_format(
        F.date_add(F.lit(FIRST_DAY), (s["a"] * many + s["b"]).cast("int")), "yyyy-MM-dd"))[0]
    new = F.when(form == "yyyy-MM-dd", moved).otherwise(F.concat_ws(".", F.right(moved, F.lit(2)), F.substring(moved, 6, 2), F.left(moved, F.lit(4))))
    return F.coalesce(F.when(day.isNotNull(), new), found)


def kind_of(found: Column) -> Column:
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(F.contains(found, F.lit("@")), "email").when(whole(IP), "address").when(whole(DATE), "date")
            .when(F.startswith(found, F.lit("+")), "phone").when(found.rlike(r"^[\d \-]{13,37}$") & (F.length(F.regexp_replace(found, r"\D", "")) < 20), "card")
            .otherwise("key"))


def pseudonym(found: Column, key: str) -> Column:
    """The pseudonym of one piece of personal data that PATTERN found."""
    digest = F.sha2(F.concat(F.lit(key + "|"), F.lower(found)), 256)
    kind = kind_of(found)
    return (F.when(kind == "email", F.concat(F.lit("user-"), F.left(digest, F.lit(16)), F.lit("@mail.invalid")))
            .when(kind == "address", _address(found, key)).when(kind == "date", _date(found, key))
            .when(kind == "phone", _phone(found, key)).when(kind == "card", _card(found, key))
            .otherwise(F.left(digest, F.length(found))))


def pseudonymised(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and the kinds replaced, in order, in ``replaced``.

    Every other column stays; one already called ``replaced`` is itself replaced. A null
    text stays null with no kinds; a text without personal data stays as it is. Repeated
    rows get the same text; an empty table gives an empty result.
    """
    found = F.regexp_extract_all("text", F.lit(PATTERN), F.lit(0))
    marked = docs.drop("replaced").withColumn("__found", F.when(F.col("text").rlike("[0-9@]"), found).otherwise(F.array().cast("array<string>")))
    marked = marked.withColumn("__names", F.transform("__found", lambda x: pseudonym(x, key)))
    changed = F.filter(F.arrays_zip("__found", "__names"), lambda x: x["__found"] != x["__names"])
    between = F.split("text", PATTERN, -1)
    new = F.array_join(F.zip_with(between, "__names",
                                  lambda gap, name: F.concat(gap, F.coalesce(name, F.lit("")))), "")
    return (marked.withColumn("replaced", F.coalesce(F.transform(changed, lambda x: kind_of(x["__found"])), F.array().cast("array<string>")))
            .withColumn("text", F.when(F.size("__found") > 0, new).otherwise(F.col("text")))
            .select(*[c for c in docs.columns if c != "replaced"], "replaced"))
