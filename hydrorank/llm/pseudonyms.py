"""Format-preserving pseudonyms for personal data, in DataFrame expressions only.

Card, account (IBAN) and phone numbers, network addresses and dates are permuted within
their own format by a keyed Feistel network, so the result still reads as such a value,
different values stay different, and equal values stay linked across documents. Mail
addresses and long hexadecimal secrets have no small format to permute; they get keyed digests.

Phone numbers are found with a country code, and without one as written in North America,
Spain and countries that dial a leading 0. Bare digits without "+" or a leading 0 could be
any quantity and stay, as do dates with two-digit years or months in words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrorank.sources.tables import table_path

ROUNDS = 8

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
CARD = r"(?<![\d.-])(?:\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5}|\d{13,19})(?![\d-])"
#: Year first, or last after day and month in either order; one separator throughout.
DATE = "|".join(
    rf"(?<!\d)(?<!\d{s})(?:(?:19|20)\d\d{s}[01]?\d{s}[0-3]?\d|[0-3]?\d{s}[0-3]?\d{s}(?:19|20)\d\d)(?!\d|{s}\d)" for s in ("-", "/", r"\."))

#: Countries by the length of their account numbers.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}
IBAN = r"(?<![0-9A-Za-z])(?=[A-Za-z]{2}\d\d)(?i:%s)(?![0-9A-Za-z])" % "|".join(
    rf"(?:{names.replace(' ', '|')})\d\d(?:[ \u00a0-]?[0-9A-Z]){{{size - 4}}}" for size, names in IBAN_COUNTRIES.items())

GAP = r"[ .\u00a0\u202f-]"
ALONE = r"(?<![\d+])(?<!\d[.,/-])"
#: Ten digits after the code 1, which may be missing where area and exchange are valid.
NORTH_AMERICAN = (rf"(?<![\d+])(?:\+|00)1{GAP}?\(?\d{{3}}\)?{GAP}?\d{{3}}{GAP}?\d{{4}}(?!\d)"
                  rf"|{ALONE}(?:1{GAP}?)?(?:\([2-9]\d\d\){GAP}?|[2-9]\d\d{GAP})[2-9]\d\d{GAP}?\d{{4}}(?!\d|[.,]\d)")
COUNTRY = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Codes of countries whose numbers all have one length, so that a number behind the phone number is not taken for its end.
EVEN_COUNTRIES = {8: "45|47|65", 9: "31|33|34|41|48|56|61|351|380|420|421", 10: "7|30|44|52|57|58|90|91", 11: "86"}
NEXT = r"[ ()./\u00a0\u202f-]{0,3}"
INTERNATIONAL = rf"(?<![\d+])(?:\+|00{GAP}?|011{GAP})(?:%s|[2-9](?:{NEXT}(?!{DATE}|{ADDRESS}|{CARD})\d){{7,14}})(?!\d)" % "|".join(
    rf"(?:{codes})(?:{GAP}?\(0\))?(?:{NEXT}\d){{{size}}}(?!\d)" for size, codes in EVEN_COUNTRIES.items())
#: With a leading 0 (in pairs, bare, area and blocks), or the nine digits of Spain in groups.
NATIONAL = (rf"{ALONE}(?:0[1-9](?:{GAP}?\d\d){{4}}"
            rf"|0[1-9]\d{{9}}|(?:\(0[1-9]\d{{1,4}}\){GAP}?|0[1-9]\d{{1,4}}(?:{GAP}|/))(?:\d{{3,4}}{GAP}\d{{3,4}}|\d{{5,8}}|\d{{2,3}}(?:{GAP}\d\d){{2,3}})"
            r"|[6-9]\d\d(?:[ \u00a0-]\d{3}){2}|[6-9]\d\d(?:[ \u00a0-]\d\d){3}|[89]\d[ \u00a0-]\d{3}(?:[ \u00a0-]\d\d){2})(?!\d|[.,]\d)")
PHONE = "|".join((NORTH_AMERICAN, INTERNATIONAL, NATIONAL))
SECRET = r"(?<![0-9A-Za-z])(?:[0-9A-Fa-f]{64}|[0-9A-Fa-f]{40}|[0-9A-Fa-f]{32})(?![0-9A-Za-z])"
# All but mail, secrets and accounts start with one of a few signs, which spares most places of a text the long search.
ANY = "|".join((MAIL, SECRET, IBAN, rf"(?=[\d+(])(?:{ADDRESS}|{DATE}|{PHONE}|{CARD})"))

#: Dates are permuted among the 200 x 365 days from here on (to 12 November 2099).
FIRST_DAY, YEARS, DAYS = "1900-01-01", 200, 365
#: Most moves of one date; a longer way has a chance below 10^-14.
MOVES = 64


def _keyed(key: Column, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2^60."""
    return F.conv(F.substring(F.sha2(F.concat_ws("|", key, *parts), 256), 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, n_left: Column, n_right: Column, key: Column, kind: Column) -> Column:
    """Permute the pairs (left below n_left, right below n_right): a struct ``a``, ``b``."""
    pair = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def turn(at: Column, k: Column) -> Column:
        even = k % 2 == 0
        return F.struct(
            F.when(even, (at["a"] + _keyed(key, kind, k, at["b"])) % n_left).otherwise(at["a"]).alias("a"),
            F.when(even, at["b"]).otherwise((at["b"] + _keyed(key, kind, k, at["a"])) % n_right).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), pair, turn)


def permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """Permute digit strings of one length (2 to 36 digits) among themselves."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    new = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(rest), key,
                  F.concat(F.lit(kind), F.length(digits)))
    return F.concat(F.lpad(new["a"].cast("string"), half, "0"), F.lpad(new["b"].cast("string"), rest, "0"))


def luhn_sum(digits: Column, double_last: bool) -> Column:
    """Sum of the digits, every second one doubled (and its digits added), counted from the right."""
    step = F.lit(0 if double_last else 1)
    places = F.sequence(F.lit(0), F.length(digits) - 1)

    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - place, F.lit(1)).cast("int")
        doubled = 2 * digit - F.when(digit > 4, 9).otherwise(0)
        return total + F.when(place % 2 == step, doubled).otherwise(digit)

    return F.aggregate(places, F.lit(0), add)


def refill(template: Column, digits: Column) -> Column:
    """Put ``digits``, in order, in the places of the digits of ``template``."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))

    def put(done: Column, sign: Column) -> Column:
        is_digit = sign.between("0", "9")
        return F.struct(F.concat(done["text"], F.when(is_digit, F.substr(digits, done["at"], F.lit(1))).otherwise(sign)).alias("text"),
                        (done["at"] + is_digit.cast("int")).alias("at"))

    return F.aggregate(F.split(template, ""), start, put, lambda done: done["text"])


def _address(value: Column, key: Column) -> Column:
    part = [F.split_part(value, F.lit("."), F.lit(k)).cast("long") for k in (1, 2, 3, 4)]
    new = feistel(part[0] * 256 + part[1], part[2] * 256 + part[3], F.lit(65536), F.lit(65536), key, F.lit("address"))
    octets = lambda half: F.concat_ws(".", F.floor(half / 256).cast("long"), half % 256)
    return F.aggregate(F.array(new), F.lit(""), lambda _, x: F.concat_ws(".", octets(x["a"]), octets(x["b"])))


def _phone(value: Column, key: Column) -> Column:
    # Country code, leading 0 and the first digit stay; in North America also the exchange's first, as neither may be 0 or 1.
    # The same digits are permuted with and without country code, so both spellings stay linked.
    digits = F.regexp_replace(value, r"\D", "")
    ten = F.right(digits, F.lit(10))
    dialled = F.regexp_replace(F.regexp_replace(value, r"^(?:\+|00|011(?=\D))", "+"), r"[^\d+]", "")
    american = value.rlike(f"^(?:{NORTH_AMERICAN})$")
    body = F.when(american, F.concat(F.substring(ten, 2, 2), F.substring(ten, 5, 6))).otherwise(F.regexp_replace(dialled, rf"^(?:\+{COUNTRY})?0?\d", ""))
    new = F.transform(F.array(body), lambda x: permute_digits(x, key, "phone"))
    start = lambda n: F.substr(digits, F.lit(1), F.length(digits) - n)
    return F.transform(new, lambda x: refill(value, F.when(american, F.concat(
        start(9), F.substring(x, 1, 2), F.substring(ten, 4, 1), F.substring(x, 3, 6))).otherwise(F.concat(start(F.length(x)), x))))[0]


def iban_remainder(account: Column) -> Column:
    """Remainder by 97 of an account number without blanks, its first four signs moved to the end and letters read as 10 to 35."""
    signs = F.split(F.concat(F.substr(account, F.lit(5)), F.substring(account, 1, 4)), "")

    def add(rest: Column, sign: Column) -> Column:
        return F.when(sign.between("0", "9"), rest * 10 + F.ascii(sign) - 48).otherwise(rest * 100 + F.ascii(sign) - 55) % 97

    return F.aggregate(F.filter(signs, lambda sign: sign != ""), F.lit(0), add)


def _iban(value: Column, key: Column) -> Column:
    # Country and letters stay; the digits behind the check digits are permuted and the check digits made valid again.
    account = F.upper(F.regexp_replace(value, "[^0-9A-Za-z]", ""))
    country, rest = F.substring(account, 1, 2), F.substr(account, F.lit(5))
    new = F.transform(F.array(F.regexp_replace(rest, r"\D", "")), lambda x: permute_digits(x, key, "iban"))
    check = lambda x: F.lpad((98 - iban_remainder(F.concat(country, F.lit("00"), refill(rest, x)))).cast("string"), 2, "0")
    changed = F.transform(new, lambda x: refill(value, F.concat(check(x), x)))[0]
    return F.when((iban_remainder(account) == 1) & rest.rlike(r"\d\D*\d"), changed).otherwise(value)


def _card(value: Column, key: Column) -> Column:
    # All digits but the last are permuted; the last is the check digit that makes them valid again.
    digits = F.regexp_replace(value, r"\D", "")
    body = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = lambda x: ((10 - luhn_sum(x, True) % 10) % 10).cast("string")
    changed = F.transform(F.array(body), lambda x: refill(value, F.concat(x, check(x))))[0]
    return F.when(luhn_sum(digits, False) % 10 == 0, changed).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    # Of day and month the day comes first, unless the second number is too large for a month. Days up to the 12th
    # and later ones are permuted among themselves, so results can be read in the order of the value they replace.
    part = F.split(value, r"\D")
    year_first, month_first = F.length(part[0]) == 4, part[1].cast("int") > 12
    text = F.when(year_first, F.concat_ws("-", part)).when(month_first, F.concat_ws("-", part[2], part[0], part[1])).otherwise(F.concat_ws("-", F.reverse(part)))
    number = F.datediff(F.try_to_timestamp(text, F.lit("y-M-d")).cast("date"), F.lit(FIRST_DAY))
    day = lambda n: F.date_add(F.lit(FIRST_DAY), n.cast("int"))
    late = lambda n: F.dayofmonth(day(n)) > 12

    def move(n: Column) -> Column:
        new = feistel(F.floor(n / DAYS), n % DAYS, F.lit(YEARS), F.lit(DAYS), key, F.lit("date"))
        return F.transform(F.array(new), lambda x: x["a"] * DAYS + x["b"])[0]

    # Moving on until the day is of the same kind keeps this a permutation; half of all moves or so end there.
    moved = F.transform(F.array(number.cast("long")), lambda old: F.aggregate(
        F.sequence(F.lit(1), F.lit(MOVES)), F.struct(old.alias("n"), F.lit(False).alias("done")),
        lambda at, _: F.when(at["done"], at).otherwise(F.transform(F.array(move(at["n"])), lambda n: F.struct(n.alias("n"), (late(n) == late(old)).alias("done")))[0]),
        lambda at: at["n"]))
    short = value.rlike(r"(?<!\d)\d(?!\d)")

    def write(n: Column) -> Column:
        sign = F.regexp_extract(value, r"\D", 0)
        forms = [F.date_format(day(n), form) for form in ("yyyy", "MM", "dd", "M", "d")]
        month, date = F.when(short, forms[3]).otherwise(forms[1]), F.when(short, forms[4]).otherwise(forms[2])
        join = lambda *parts: F.concat(parts[0], sign, parts[1], sign, parts[2])
        return F.when(year_first, join(forms[0], month, date)).when(month_first, join(month, date, forms[0])).otherwise(join(date, month, forms[0]))

    return F.when(number.between(0, YEARS * DAYS - 1), F.transform(moved, write)[0]).otherwise(value)


def _pseudonym(value: Column, key: Column) -> Column:
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digest = F.sha2(F.concat_ws("|", key, F.lower(value)), 256)
    return (F.when(value.contains("@"), F.concat(F.lit("user."), F.substring(digest, 1, 16), F.lit("@example.invalid")))
            .when(whole(SECRET), F.substr(F.when(value == F.lower(value), digest).otherwise(F.upper(digest)), F.lit(1), F.length(value)))
            .when(whole(IBAN), _iban(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(whole(PHONE), _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymise(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The same rows with personal data in the text replaced, and ``n_replaced``, the number of values changed.

    Numbers that fail validation (check digit, calendar, address range) stay. A null text
    stays null with 0 replaced; an empty one stays empty; other columns are untouched, but
    for a column ``n_replaced``, which is replaced.
    """
    text, secret = F.col(text_column), F.lit(key)
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    # Every value holds a digit or an at sign; texts without either are not searched further.
    found = F.when(text.rlike("[0-9@]"), F.transform(values, lambda v: F.struct(v.alias("old"), _pseudonym(v, secret).alias("new"))))
    docs = docs.drop("n_replaced").withColumn("_found", found)
    joined = F.array_join(F.zip_with(F.split(text, ANY, -1), "_found", lambda between, v: F.concat(between, F.coalesce(v["new"], F.lit("")))), "")
    changed = F.size(F.filter("_found", lambda v: v["old"] != v["new"]))
    return (docs.withColumn(text_column, F.when(F.col("_found").isNull(), text).otherwise(joined))
            .withColumn("n_replaced", F.when(F.col("_found").isNull(), 0).otherwise(changed)).drop("_found"))


def session_key(spark: SparkSession) -> str:
    """The secret in the setting hydrorank.pseudonym.key; without it, a public one that only suits trial runs."""
    return spark.conf.get("hydrorank.pseudonym.key", "trial run")


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text with personal data replaced by linked pseudonyms."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return pseudonymise(docs, session_key(spark))
