"""Keyed, format-preserving pseudonyms for personal data in texts.

DataFrame functions only: values are found, checked and replaced inside one
projection, without a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What may be personal data. A value counts only if its check holds too.
#: Look-behinds keep a match from starting inside a longer run, which also
#: makes the search linear on very long ones.
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])"
DATE = r"(?<![0-9.-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
#: Dates in other orders, all parts with the same separator.
WRITTEN_DATE = (r"(?<![0-9./-])(?:[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}|[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}"
                r"|[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})(?![0-9]|[./-][0-9])")
PHONE = r"(?<![0-9])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
#: Other numbers with a country code, in one piece or in groups.
PHONE_ABROAD = (r"(?<![0-9+])\+(?:[1-9][0-9]{7,14}|[1-9][0-9]{0,2}(?:[ -]\(?[0-9]{2,10}\)?){1,4})"
                r"(?![0-9]|[.-][0-9])")
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ADDRESS = r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])"
CARD = r"(?<![0-9])(?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{13,19})(?![0-9])"
#: A hex secret may be all digits, so it is tried before cards.
KINDS = {"email": EMAIL, "secret": SECRET, "date": DATE, "written date": WRITTEN_DATE, "phone": PHONE,
         "phone abroad": PHONE_ABROAD, "social": SOCIAL, "address": ADDRESS, "card": CARD}
ANY = "|".join(KINDS.values())

ROUNDS = 8
#: Days from 1900-01-01 to 2099-12-31, and their two factors.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (319, 229)
#: Steps in which a day past the 12th of its month finds another such day. Each
#: finds one in six of ten cases.
DAY_STEPS = 40


def keyed(key: str, *parts: Column) -> Column:
    """The first 60 bits of a keyed SHA-256 of ``parts``."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts]), 256), 1, 15),
                  16, 10).cast("long")


def feistel(value: Column, high: Column, low: Column, key: str, tweak: Column) -> Column:
    """A keyed permutation of 0 .. ``high`` * ``low`` - 1.

    The value is a pair (value div low, value mod low). Rounds take turns at
    adding a keyed hash of one half to the other, modulo that half's size,
    which can be undone whatever the hash; so different values stay
    different, and the halves need not be alike."""
    start = F.struct(F.call_function("div", value, low).alias("h"), F.pmod(value, low).alias("l"))

    def turn(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(state["h"] + keyed(key, tweak, i, state["l"]), high)).otherwise(state["h"]).alias("h"),
            F.when(even, state["l"]).otherwise(F.pmod(state["l"] + keyed(key, tweak, i, state["h"]), low)).alias("l"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn, lambda s: s["h"] * low + s["l"])


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (up to 18)."""
    n = F.length(digits)
    half = F.floor(n / 2)
    power = lambda k: F.rpad(F.lit("1"), (k + 1).cast("int"), "0").cast("long")
    return F.lpad(feistel(digits.cast("long"), power(n - half), power(half), key, F.concat(F.lit(kind), n))
                  .cast("string"), n.cast("int"), "0")


def luhn_sum(digits: Column, doubled_last: bool) -> Column:
    """Sum of digits in which every second one counts double, from the right."""
    back = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    odd = 0 if doubled_last else 1

    def value(c: Column, i: Column) -> Column:
        d = c.cast("int")
        return F.when(i % 2 == odd, F.when(d > 4, d * 2 - 9).otherwise(d * 2)).otherwise(d)

    return F.aggregate(F.transform(back, value), F.lit(0), lambda a, b: a + b)


def in_format(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced by ``digits``, in order."""
    chars = F.filter(F.split(shape, ""), lambda c: c != "")
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))

    def put(state: Column, c: Column) -> Column:
        digit = c.rlike("^[0-9]$")
        return F.struct(F.concat(state["text"], F.when(digit, F.substr(digits, state["next"], F.lit(1))).otherwise(c))
                        .alias("text"), (state["next"] + digit.cast("int")).alias("next"))

    return F.aggregate(chars, start, put, lambda s: s["text"])


def day_number(year: Column, month: Column, day: Column) -> Column:
    """Days since FIRST_DAY, null unless there is such a date in range."""
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    days = F.datediff(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY).cast("date"))
    return F.when(days.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1), days.cast("long"))


def permuted_day(days: Column, key: str) -> Column:
    high, low = (F.lit(n).cast("long") for n in DAY_FACTORS)
    return feistel(days, high, low, key, F.lit("date"))


def written_date(value: Column, key: str) -> Column:
    """The pseudonym of a WRITTEN_DATE in its own order, null if it is no date.

    With slashes the month comes before the day, else the day before the
    month; a value that is a date only the other way round is read so. Its day
    is then past the 12th, and so must be that of its pseudonym, or that could
    be read as another date."""
    first, second, last = (F.split(value, "[./-]")[i] for i in range(3))
    mark, start = F.regexp_extract(value, "[./-]", 0), F.lit(FIRST_DAY).cast("date")
    month_day, day_month = day_number(last, first, second), day_number(last, second, first)
    late = lambda days: F.dayofmonth(F.date_add(start, days.cast("int"))) > 12

    def other_way(days: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(1), F.lit(DAY_STEPS)), permuted_day(days, key),
                           lambda d, _: F.when(late(d), d).otherwise(permuted_day(d, key)))

    def in_order(days: Column, pattern: str) -> Column:
        letters = F.when(value.rlike("(?:^|[./-])[0-9](?:[./-]|$)"), pattern.replace("MM", "M").replace("dd", "d")).otherwise(pattern)
        return F.call_function("date_format", F.date_add(start, days.cast("int")), F.replace(letters, F.lit("/"), mark))

    return (F.when(value.rlike("^[0-9]{4}"), in_order(permuted_day(day_number(first, second, last), key), "yyyy/MM/dd"))
            .when((mark == "/") & month_day.isNotNull(), in_order(permuted_day(month_day, key), "MM/dd/yyyy"))
            .when(mark == "/", in_order(other_way(day_month), "dd/MM/yyyy"))
            .when(day_month.isNotNull(), in_order(permuted_day(day_month, key), "dd/MM/yyyy"))
            .otherwise(in_order(other_way(month_day), "MM/dd/yyyy")))


def pseudonym(value: Column, key: str) -> Column:
    """Struct ``kind`` and ``text`` for one match of ANY; a null kind and the
    unchanged text if the value fails its check.

    Dates must exist and lie in 1900 to 2099, the numbers of an address stay
    below 256, and a card number must satisfy the Luhn check, which its
    pseudonym then satisfies too. A date gets the same day in every order of
    its parts. Phone numbers keep their country code; those without one count
    only in groups of 3, 3 and 4 digits, and dates only in digits. E-mail names
    and hex secrets, which are no numbers, get a keyed digest; the domain stays."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    made = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("text"))
    digits = F.regexp_replace(value, "[^0-9]", "")

    name = F.concat(F.lit("p"), F.lower(F.hex(keyed(key, F.lit("email"), F.lower(value)))))
    secret = F.substr(F.concat(*[F.sha2(F.concat_ws("|", F.lit(key), F.lit(str(i)), F.lower(value)), 256)
                                 for i in range(2)]), F.lit(1), F.length(value))

    day = day_number(*[F.split(value, "-")[i] for i in range(3)])
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), permuted_day(day, key).cast("int")).cast("string")
    written = written_date(value, key)

    octets = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    half = F.lit(65536).cast("long")
    address = feistel(F.aggregate(octets, F.lit(0).cast("long"), lambda a, b: a * 256 + b), half, half, key,
                      F.lit("address"))
    address = F.concat_ws(".", *[F.pmod(F.shiftright(address, s), F.lit(256)).cast("string") for s in (24, 16, 8, 0)])

    phone = F.concat(F.substr(digits, F.lit(1), F.length(digits) - 10),
                     permuted_digits(F.right(digits, F.lit(10)), key, "phone"))
    code = F.greatest(F.length(F.regexp_extract(value, r"^\+([0-9]+)[ -]", 1)), F.lit(1))
    abroad = F.concat(F.substr(digits, F.lit(1), code),
                      permuted_digits(F.substr(digits, code + 1, F.length(digits) - code), key, "abroad"))
    payload = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    card = F.transform(F.array(payload), lambda p: F.concat(
        p, F.pmod(-luhn_sum(p, doubled_last=True), F.lit(10)).cast("string")))[0]
    return (F.when(value.contains("@"), made("email", F.concat(name, F.lit("@"), F.substring_index(value, "@", -1))))
            .when(whole(SECRET), made("secret", F.when(value.rlike("[A-F]"), F.upper(secret)).otherwise(secret)))
            .when(whole(DATE) & day.isNotNull(), made("date", date))
            .when(whole(WRITTEN_DATE) & written.isNotNull(), made("date", written))
            .when(whole(SOCIAL), made("social", in_format(value, permuted_digits(digits, key, "social"))))
            .when(whole(PHONE), made("phone", in_format(value, phone)))
            .when(whole(PHONE_ABROAD) & F.length(digits).between(8, 15), made("phone", in_format(value, abroad)))
            .when(whole(ADDRESS) & F.forall(octets, lambda p: p < 256), made("address", address))
            .when(whole(CARD) & (luhn_sum(digits, doubled_last=False) % 10 == 0), made("card", in_format(value, card)))
            .otherwise(F.struct(F.lit(None).cast("string").alias("kind"), value.alias("text"))))


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced and a column
    ``replaced``: the replacements in order, as structs of ``kind`` and
    ``text`` (their pseudonym).

    The same value under the same ``key`` becomes the same pseudonym in every
    document, and for numbers and dates no two values share one. Texts
    without personal data stay as they are, as do null texts (``replaced`` is
    then empty). An existing column ``replaced`` is overwritten."""
    found = F.transform(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), lambda v: pseudonym(v, key))
    rest = F.split("text", ANY, -1)
    woven = F.zip_with("replaced", F.slice(rest, F.lit(2), F.size("replaced")),
                       lambda value, after: F.concat(value["text"], after))
    text = (F.when(F.size("replaced") == 0, F.col("text"))
            .otherwise(F.concat(F.element_at(rest, 1), F.array_join(woven, ""))))
    return (docs.withColumn("replaced", F.coalesce(found, F.array().cast("array<struct<kind:string,text:string>>")))
            .withColumn("text", text)
            .withColumn("replaced", F.filter("replaced", lambda v: v["kind"].isNotNull())))
