"""All personal data here is made up for the tests."""

import datetime as dt
import hashlib
import re

from forgecat.llm.pseudonyms import feistel, with_pseudonyms
from pyspark.sql import functions as F
from tests.llm.rows import SCHEMA, documents


def luhn(number):
    digits = [int(c) for c in reversed(re.sub(r"\D", "", number))]
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0


def replaced(spark, texts, key="k"):
    return [r.text for r in with_pseudonyms(documents(spark, texts), key).orderBy("doc_id").collect()]


def test_feistel_is_a_permutation(spark):
    for high, low in ((7, 3), (1, 5), (10, 100), (319, 229)):
        n = high * low
        moved = spark.range(n).select(feistel(F.col("id"), F.lit(high).cast("long"), F.lit(low).cast("long"), "k", F.lit("t")))
        assert sorted(r[0] for r in moved.collect()) == list(range(n))


def test_formats_checks_and_links(spark):
    values = ["4539578763621486", "4539 5787 6362 1486", "+1 (212) 555-0187", "212-555-0187", "078-05-1120", "2019-02-28",
              "10.200.3.255", "ada.77@example.org", "0f" * 20]
    texts = [f"x {v}, y" for v in values] + [f"{v}" for v in values]
    got = replaced(spark, texts)
    for value, first, second in zip(values, got, got[len(values):]):
        assert first == f"x {second}, y" and second != value
        if "@" not in value and len(value) < 40:
            assert re.sub(r"\d+" if "." in value else r"\d", "9", second) == re.sub(r"\d+" if "." in value else r"\d", "9", value)
    assert luhn(got[9]) and luhn(got[10]) and re.sub(" ", "", got[10]) == got[9]
    assert all(int(p) < 256 for p in got[15].split("."))
    assert replaced(spark, texts, key="other")[9] != got[9]


def test_values_that_fail_their_check_stay(spark):
    texts = ["4539578763621487", "2019-02-30", "300.1.1.1", "12345", "a@b", "version 1.2.3", None, "", "no data"]
    assert replaced(spark, texts) == texts


def test_long_texts_and_columns(spark):
    long = "é.-" * 100_000 + " 10.0.0.1 " + "7" * 100_000
    docs = documents(spark, [long]).withColumn("replaced", F.lit(1))
    row = with_pseudonyms(docs, "k").first()
    assert row.text != long and len(row.replaced) == 1 and row.text.endswith("7" * 100_000)
    assert with_pseudonyms(spark.createDataFrame([], SCHEMA), "k").count() == 0


def keyed(*parts):
    return int(hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()[:15], 16)


def permuted(value, high, low, tweak, key="k"):
    h, l = divmod(value, low)
    for i in range(8):
        if i % 2 == 0:
            h = (h + keyed(key, tweak, i, l)) % high
        else:
            l = (l + keyed(key, tweak, i, h)) % low
    return h * low + l


def day_after(date, late=False):
    start = dt.date(1900, 1, 1)
    while True:
        date = start + dt.timedelta(permuted((date - start).days, 319, 229, "date"))
        if date.day > 12 or not late:
            return date


def digits_after(value, kept, kind):
    """``value`` with all its digits but the first ``kept`` permuted."""
    digits = re.sub(r"\D", "", value)
    n = len(digits) - kept
    new = digits[:kept] + str(permuted(int(digits[kept:]), 10 ** (n - n // 2), 10 ** (n // 2), f"{kind}{n}")).zfill(n)
    places = iter(new)
    return re.sub(r"\d", lambda _: next(places), value)


def test_pseudonyms_equal_a_plain_version(spark):
    day = lambda *d, late=False: day_after(dt.date(*d), late)
    expected = {
        "2019-02-28": day(2019, 2, 28).isoformat(),
        "02/28/2019": day(2019, 2, 28).strftime("%m/%d/%Y"),
        "28/02/2019": day(2019, 2, 28, late=True).strftime("%d/%m/%Y"),
        "28.02.2019": day(2019, 2, 28).strftime("%d.%m.%Y"),
        "05-03-1987": day(1987, 3, 5).strftime("%d-%m-%Y"),
        "03-25-1987": day(1987, 3, 25, late=True).strftime("%m-%d-%Y"),
        "2019/02/28": day(2019, 2, 28).strftime("%Y/%m/%d"),
        "7/4/1999": "{0.month}/{0.day}/{0.year}".format(day(1999, 7, 4)),
        "212-555-0187": digits_after("212-555-0187", 0, "phone"),
        "+1 (212) 555-0187": digits_after("+1 (212) 555-0187", 1, "phone"),
        "+49 30 1234567": digits_after("+49 30 1234567", 2, "abroad"),
        "+44 20 7946 0958": digits_after("+44 20 7946 0958", 2, "abroad"),
        "+12125550187": digits_after("+12125550187", 1, "abroad"),
        "078-05-1120": digits_after("078-05-1120", 0, "social"),
        "10.200.3.255": ".".join(str(b) for b in permuted(
            int.from_bytes(bytes([10, 200, 3, 255])), 65536, 65536, "address").to_bytes(4)),
        "Ada.77@example.org": f"p{keyed('k', 'email', 'ada.77@example.org'):x}@example.org",
    }
    got = replaced(spark, [f"on {v}, or" for v in expected])
    assert dict(zip(expected, got)) == {v: f"on {p}, or" for v, p in expected.items()}
    kept = ["31/04/2019", "13/13/2019", "30.02.2019", "1.2.2019.4", "2019/13/01", "1/2/1850", "+12 34", "3+10 200", "1/2/20190"]
    assert replaced(spark, kept) == kept


def test_no_two_dates_share_a_pseudonym(spark):
    days = [dt.date(2001, 1, 1) + dt.timedelta(n) for n in range(365)]
    texts = sorted({d.strftime(f) for d in days for f in ("%m/%d/%Y", "%d/%m/%Y")})
    assert len(set(replaced(spark, texts))) == len(texts)
