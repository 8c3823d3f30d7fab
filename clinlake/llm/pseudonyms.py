"""Format-preserving pseudonyms for personal data in texts.

A value is found by its form and validated (check digit, ranges, calendar).
A keyed Feistel network then permutes all values of that format, so the
pseudonym is a valid value too, two values never share one, and the same value
gets the same pseudonym in every document. Everything is a SQL expression.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinlake.llm.expressions import let
from clinlake.llm.tables import read_table

#: The session setting that holds the key. Without it every call draws a new one.
KEY_SETTING = "spark.clinlake.pseudonymKey"
ROUNDS = 10

EMAIL = r"(?<![\p{L}\p{N}_.+-])[\p{L}\p{N}_.+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++"
SECRET = r"(?i:\b(?:token|password|passwd|secret|api[_-]?key)\s*[=:]\s*[\"']?)[A-Za-z0-9+/_=-]{8,}+"
ACCESS_KEY = r"\b(?:AKIA|ASIA|ghp_|sk-)[A-Za-z0-9]{16,}+"
BEARER = r"\b(?i:bearer)\s{1,9}(?=[A-Za-z_.~+/-]{0,99}\d)[A-Za-z0-9_.~+/-]{16,}+=*+"
#: A global or private address of eight groups, or of fewer around a double colon.
IPV6_ADDRESS = r"(?<![\w:.])(?i:(?=[23][0-9a-f]{3}:|f[cde][0-9a-f]{2}:)(?:(?:[0-9a-f]{1,4}:){7}[0-9a-f]{1,4}|(?=(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{0,4}(?![\w:]))[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5}::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5})?))(?![\w:])"
IP_ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = r"(?<![\w+])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1[ .-]?\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4})(?!\d)"
#: Ten digits are a phone number after a word that says so.
_CALL = r"\b(?i:phone|telephone|tel|call|mobile|cell|fax)\b[^\w\n]{1,3}"
BARE_PHONE = rf"(?=\d{{10}}(?![\w-]))(?<={_CALL}|{_CALL}(?i:me|us|number|no|at|on|is)[^\w\n]{{1,3}}|{_CALL}(?i:me|us|number)\s(?i:at|on|is)\s)\d{{10}}"
SOCIAL_NUMBER = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
DATE = r"(?<![\w.-])\d{4}-\d{2}-\d{2}(?:(?=T\d\d:?\d\d)|(?![\w-]))"
#: Day or month first, or the year first without hyphens.
WRITTEN_DATE = r"(?<![\w./])(?:\d{4}(?<a>[./])\d{1,2}\k<a>\d{1,2}|\d{1,2}(?<b>[./])\d{1,2}\k<b>\d{4}|(?<!-)\d{1,2}-\d{1,2}-\d{4}(?!-))(?!\w|[./]\d)"
# A phone number goes on over a blank unless an address or a date begins there; when it is long enough, unless another number does.
_OTHER = r"\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)|\d{1,2}[./-]\d{1,2}[./-]\d{4}|\d{4}[./-]\d{1,2}[./-]\d{1,2}(?!\d)"
_NUMBER = r"0[1-9](?:[ .-]?\d\d){4}|0\d{2,4}[ /-]\d{3}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}|\d{4}[ -]\d{4}[ -]\d{4}"
_GAP, _LATE_GAP = (rf"(?:[./-]|[ ./()-]{{1,4}}+(?!{other}))?" for other in (_OTHER, f"{_OTHER}|{_NUMBER}"))
#: With a country code, or with the 0 before an area; and Spanish numbers, which have neither.
WORLD_PHONE = (
    rf"(?<![\w+.-])(?:(?:\+|00)[1-9](?:{_GAP}\d){{7,9}}(?:{_LATE_GAP}\d){{0,5}}|\(?0[1-9](?:{_GAP}\d){{7,8}}(?:{_LATE_GAP}\d){{0,2}}"
    r"|(?:[6-9]\d\d(?: \d\d){3}|9\d \d{3} \d\d \d\d|[67]\d\d(?:(?<c>[ -])\d{3})(?:\k<c>\d{3})(?!\k<c>\d{3}(?![\d.-]))))(?!\d)"
)
COUNTRY_CODE = r"(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: Countries by the length of their account numbers (IBAN).
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = "|".join(rf"(?:{'|'.join(c.split())})\d\d(?:[ -]?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())
#: Digits that may hold card numbers, and those of n digits in them, which may overlap.
DIGIT_RUN = r"(?<![\w.-])\d(?:[ -]?\d){12,}+"
CARD_IN_RUN = r"(?<![\w.-])(?=(\d(?:[ -]?\d){%d})(?![\w-]))"
#: Around a card or account number; its last digits are not the beginning of an IP address or a date.
CARD_START, CARD_END = r"(?<![\w.-])", r"(?![\w-])(?!(?<=[ -]\d{1,3})(?:(?:\.\d{1,3}){3}|[./]\d{1,2}[./]\d{4}))"
#: What is found by its form alone.
ANY = "|".join((EMAIL, SECRET, ACCESS_KEY, BEARER, IPV6_ADDRESS, IP_ADDRESS, SOCIAL_NUMBER, PHONE, BARE_PHONE, DATE, WRITTEN_DATE, WORLD_PHONE))
#: Every match holds one of these, or begins an access key.
HINT = r"[@=:\d]|AKIA|ASIA|ghp_|sk-"

#: The calendar repeats after these days, 1800-01-01 to 2199-12-31; 146,097 = 189 x 773.
CALENDAR_START, CALENDAR_DAYS = "1800-01-01", (189, 773)


def permuted(left: Column, right: Column, sizes: tuple[Column | int, Column | int], kind: Column | str, key: str) -> Column:
    """The pair (left, right), with 0 <= left, right < sizes, permuted by a Feistel network.

    Rounds take turns: each adds to one half a keyed hash of the other, modulo
    the half's size. ``kind`` separates the permutations of different formats.
    """
    sizes = [F.lit(s).cast("long") for s in sizes]
    kind = F.lit(kind) if isinstance(kind, str) else kind

    def turn(s: Column, i: Column) -> Column:
        even = i % 2 == 0
        text = F.concat_ws(":", F.lit(key), kind, i.cast("string"), F.when(even, s.right).otherwise(s.left).cast("string"))
        mixed = F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")
        return F.struct(
            F.when(even, (s.left + mixed % sizes[0]) % sizes[0]).otherwise(s.left).alias("left"),
            F.when(even, s.right).otherwise((s.right + mixed % sizes[1]) % sizes[1]).alias("right"),
        )

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, turn)


def permuted_digits(digits: Column, kind: str, key: str) -> Column:
    """A string of 2 to 30 digits permuted among all strings of its length."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = (F.pow(F.lit(10), half).cast("long"), F.pow(F.lit(10), n - half).cast("long"))
    pair = permuted(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), sizes, F.concat(F.lit(kind), n.cast("string")), key)
    return let(pair, lambda p: F.concat(F.lpad(p.left.cast("string"), half, "0"), F.lpad(p.right.cast("string"), n - half, "0")))


def luhn_sum(digits: Column) -> Column:
    """The Luhn sum of a string of digits; card numbers have one that 10 divides."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 1, F.when(d > 4, 2 * d - 9).otherwise(2 * d)).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def with_digits(shape: Column, digits: Column, last: str = "9") -> Column:
    """``shape`` with its characters from 0 to ``last`` replaced by ``digits``, one after another."""
    def put(s: Column, c: Column) -> Column:
        is_digit = c.between("0", last)
        return F.struct(
            F.concat(s.text, F.when(is_digit, F.substr(digits, s.used + 1, F.lit(1))).otherwise(c)).alias("text"),
            (s.used + is_digit.cast("int")).alias("used"),
        )

    return F.aggregate(F.split(shape, ""), F.struct(F.lit("").alias("text"), F.lit(0).alias("used")), put).text


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, key: str) -> Column:
    def checked(body: Column) -> Column:
        check = (10 - let(F.concat(body, F.lit("0")), luhn_sum) % 10) % 10
        return F.concat(body, check.cast("string"))

    def moved(digits: Column) -> Column:
        body = let(F.substr(digits, F.lit(1), F.length(digits) - 1), lambda d: permuted_digits(d, "card", key))
        return let(let(body, checked), lambda d: with_digits(value, d))

    return let(_digits(value), moved)


def card_numbers(text: Column) -> Column:
    """The valid card numbers among the digits of ``text``, the longest first.

    A number may stand next to others, so every part of a run of digits that
    begins and ends at a separator is tried.
    """
    runs = F.array_join(F.regexp_extract_all(text, F.lit(DIGIT_RUN), F.lit(0)), "\n")
    tried = let(runs, lambda r: F.concat(*(F.regexp_extract_all(r, F.lit(CARD_IN_RUN % (n - 1)), F.lit(1)) for n in range(19, 12, -1))))
    valid = F.filter(F.array_distinct(tried), lambda v: (v != "") & (let(_digits(v), luhn_sum) % 10 == 0))
    return F.when(text.rlike(DIGIT_RUN), valid).otherwise(F.array().cast("array<string>"))


def personal_data(text: Column) -> Column:
    """A pattern of all personal data and secrets in ``text``."""
    def with_checked(checked: Column) -> Column:
        some = F.concat(F.lit(f"{ANY}|{CARD_START}(?:"), F.array_join(checked, "|"), F.lit(f"){CARD_END}"))
        return F.when(F.size(checked) > 0, some).otherwise(ANY)

    return let(F.concat(account_numbers(text), card_numbers(text)), with_checked)


def _remainder(account: Column) -> Column:
    """An account number modulo 97, its letters read as 10 to 35."""
    def add(total: Column, c: Column) -> Column:
        return F.when(c.between("0", "9"), total * 10 + F.ascii(c) - 48).otherwise(total * 100 + F.ascii(c) - 55) % 97

    return F.aggregate(F.split(account, ""), F.lit(0), add)


def _compact(account: Column) -> Column:
    return F.upper(F.regexp_replace(account, "[ -]", ""))


def account_numbers(text: Column) -> Column:
    """The international account numbers in ``text`` whose check digits are right."""
    def valid(account: Column) -> Column:
        turned = let(_compact(account), lambda a: F.concat(F.substr(a, F.lit(5)), F.substring(a, 1, 4)))
        return (F.length(_digits(account)) > 3) & (let(turned, _remainder) == 1)

    return F.filter(F.array_distinct(F.regexp_extract_all(text, F.lit(rf"(?i)(?<![\w.-])(?=({IBAN})(?![\w-]))"), F.lit(1))), valid)


def _account(value: Column, key: str) -> Column:
    """Permutes the digits, shifts the letters by a hash of the new digits and sets the check digits; the country stays."""
    country = F.upper(F.substring(value, 1, 2))

    def moved(body: Column) -> Column:
        def lettered(digits: Column) -> Column:
            def shifted(shifts: Column) -> Column:
                def shift(c: Column, i: Column) -> Column:
                    by = F.conv(F.substr(shifts, 2 * i + 1, F.lit(2)), 16, 10).cast("int")
                    return F.when(c.between("0", "9"), c).otherwise(F.char((F.ascii(c) - 65 + by) % 26 + 65))

                return with_digits(F.array_join(F.transform(F.split(body, ""), shift), ""), digits)

            return let(_hashed(digits, "account", key), shifted)

        return let(let(_digits(body), lambda d: permuted_digits(d, "account", key)), lettered)

    def written(body: Column) -> Column:
        check = 98 - let(F.concat(body, country, F.lit("00")), _remainder)
        return let(F.concat(country, F.lpad(check.cast("string"), 2, "0"), body), lambda a: with_digits(F.upper(value), a, "Z"))

    account = let(let(F.substr(_compact(value), F.lit(5)), moved), written)
    return F.when(value == F.lower(value), F.lower(account)).otherwise(account)


def _moved_day(day: Column, key: str) -> Column:
    """A day of the calendar, counted from its start, permuted."""
    b = CALENDAR_DAYS[1]
    return let(permuted(F.floor(day / b), day % b, CALENDAR_DAYS, "date", key), lambda p: p.left * b + p.right)


def _in_calendar(day: Column) -> Column:
    return day.between(0, CALENDAR_DAYS[0] * CALENDAR_DAYS[1] - 1)


def _day_date(day: Column) -> Column:
    return F.date_add(F.lit(CALENDAR_START), day.cast("int"))


def _date(value: Column, key: str) -> Column:
    """A date in any order, day first if it can be read so and the year does not lead.

    The day is permuted until it is after the 12th as before, or not: so the
    result can be read in the same orders, two dates never share one, and a
    date has the same pseudonym in every notation.
    """
    mark = F.regexp_extract(value, r"\D", 0)
    short = value.rlike(r"(?<!\d)\d(?!\d)")

    def read(p: Column) -> Column:
        def day(*order: int) -> Column:
            return F.datediff(F.try_to_date(F.concat_ws("-", *(p[i] for i in order)), "yyyy-M-d"), F.lit(CALENDAR_START))

        year_first = F.length(p[0]) == 4
        day_first = F.when(~year_first, day(2, 1, 0))
        found = F.when(year_first, day(0, 1, 2)).otherwise(F.coalesce(day_first, day(2, 0, 1)))
        return F.struct(found.cast("long").alias("day"), year_first.alias("year_first"), day_first.isNotNull().alias("day_first"))

    def moved(r: Column) -> Column:
        late = F.dayofmonth(_day_date(r.day)) > 12
        walked = F.aggregate(
            F.sequence(F.lit(0), F.lit(99)),
            _moved_day(r.day, key),
            lambda d, _: F.when((F.dayofmonth(_day_date(d)) > 12) == late, d).otherwise(_moved_day(d, key)),
        )

        def written(d: Column) -> Column:
            year = F.lpad(F.year(d).cast("string"), 4, "0")
            day, month = (F.when(short, x.cast("string")).otherwise(F.lpad(x.cast("string"), 2, "0")) for x in (F.dayofmonth(d), F.month(d)))
            ordered = F.when(r.year_first, F.array(year, month, day)).when(r.day_first, F.array(day, month, year)).otherwise(F.array(month, day, year))
            return F.regexp_replace(F.array_join(ordered, "-"), F.lit("-"), mark)

        return F.when(_in_calendar(r.day), let(_day_date(walked), written)).otherwise(value)

    return let(let(F.split(value, r"\D"), read), moved)


def _social_number(value: Column, key: str) -> Column:
    area, group, serial = (F.substring(value, *at).cast("int") for at in ((1, 3), (5, 2), (8, 4)))
    area = F.when(area > 666, area - 2).otherwise(area - 1)
    pair = permuted(area * 99 + group - 1, serial - 1, (898 * 99, 9999), "social", key)

    def written(p: Column) -> Column:
        area = F.floor(p.left / 99)
        return F.format_string("%03d-%02d-%04d", F.when(area >= 665, area + 2).otherwise(area + 1), p.left % 99 + 1, p.right + 1)

    return let(pair, written)


def _ip_address(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    n = [F.get(parts, F.lit(i)).cast("int") for i in range(4)]
    pair = permuted(n[0] * 256 + n[1], n[2] * 256 + n[3], (65536, 65536), "ip", key)
    return let(pair, lambda p: F.concat_ws(".", *(x.cast("string") for half in (p.left, p.right) for x in (F.floor(half / 256), half % 256))))


def _ipv6_address(value: Column, key: str) -> Column:
    """Written in full, with the first group as before, which tells the kind of address."""
    def groups(side: Column) -> Column:
        return F.transform(F.filter(F.split(side, ":"), lambda g: g != ""), lambda g: F.lpad(g, 4, "0"))

    def filled(sides: Column) -> Column:
        left, right = groups(sides[0]), groups(F.coalesce(F.get(sides, F.lit(1)), F.lit("")))
        return F.concat(F.array_join(left, ""), F.repeat(F.lit("0000"), 8 - F.size(left) - F.size(right)), F.array_join(right, ""))

    def moved(digits: Column) -> Column:
        halves = (F.conv(F.substring(digits, at, 14), 16, 10) for at in (5, 19))
        pair = permuted(*halves, (16**14, 16**14), "ipv6", key)
        return let(pair, lambda p: F.concat(F.substring(digits, 1, 4), *(F.lpad(F.lower(F.hex(x)), 14, "0") for x in (p.left, p.right))))

    def written(digits: Column) -> Column:
        return F.concat_ws(":", *(F.substring(digits, at, 4) for at in range(1, 33, 4)))

    return let(let(let(F.split(F.lower(value), "::"), filled), moved), written)


def _phone(value: Column, key: str) -> Column:
    return _local_number(value, F.regexp_extract(value, r"^\+\d{1,3}[ .-]?(?=(?:\D*\d){10}$)(?=[(\d])", 0), key)


def _world_phone(value: Column, key: str) -> Column:
    """Keeps the country code or the 0, and the digit after it, which tells the kind of number."""
    return _local_number(value, F.regexp_extract(value, rf"^(?:(?:\+|00){COUNTRY_CODE}[ ./-]*(?:\(0\)[ ./-]*)?\(?|\(?0)?\d", 0), key)


def _local_number(value: Column, country: Column, key: str) -> Column:
    """A phone number with all digits permuted that follow ``country``, its beginning."""
    rest = F.substr(value, F.length(country) + 1)
    moved = let(_digits(rest), lambda d: permuted_digits(d, "phone", key))
    return F.concat(country, let(moved, lambda d: with_digits(rest, d)))


def _hashed(value: Column, kind: str, key: str) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), value), 256)


def _email(value: Column, key: str) -> Column:
    return F.concat(F.substring(_hashed(F.lower(value), "email", key), 1, 20), F.lit("@mail.invalid"))


def _secret(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, r"^(?:(?i:bearer)\s+|[A-Za-z_ -]+\s*[=:]\s*[\"']?|AKIA|ASIA|ghp_|sk-)", 0)
    hidden = F.substr(value, F.length(name) + 1)
    hashed = F.repeat(_hashed(hidden, "secret", key), F.ceil(F.length(hidden) / 64).cast("int"))
    return F.concat(name, F.substr(hashed, F.lit(1), F.length(hidden)))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value matched by personal_data; a date that isn't valid stays."""
    def is_all(pattern: str) -> Column:
        return value.rlike(f"^(?:{pattern})$")

    return (
        F.when(is_all(EMAIL), _email(value, key))
        .when(is_all(SECRET) | is_all(ACCESS_KEY) | is_all(BEARER), _secret(value, key))
        .when(is_all(IPV6_ADDRESS), _ipv6_address(value, key))
        .when(is_all(IP_ADDRESS), _ip_address(value, key))
        .when(is_all(SOCIAL_NUMBER), _social_number(value, key))
        .when(is_all(PHONE) | value.rlike(r"^\d{10}$"), _phone(value, key))
        .when(is_all(DATE) | is_all(WRITTEN_DATE), _date(value, key))
        .when(is_all(WORLD_PHONE), _world_phone(value, key))
        .when(value.rlike("^[A-Za-z]"), _account(value, key))
        .otherwise(_card(value, key))
    )


def session_key(spark: SparkSession) -> str:
    """The key of the session's pseudonyms, or a new random one."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal data and secrets in ``column`` replaced by pseudonyms.

    Handles card and international account numbers, dates in digits with a year
    of four, phone numbers (North American, with a country code or the 0 before
    an area, Spanish, and ten digits after a word such as "call"), social security
    numbers and IP addresses, which keep their format and validity, and e-mail
    addresses and secrets, which become keyed hashes. Null and empty texts stay
    as they are, and so do all other columns, whatever their names.
    """
    text = F.col(f"`{column}`")

    def replaced(pattern: Column) -> Column:
        found = F.regexp_extract_all(text, pattern, F.lit(0))
        changed = F.array_append(F.transform(found, lambda v: pseudonym(v, key)), F.lit(""))
        return F.array_join(F.zip_with(F.split(text, pattern, -1), changed, lambda a, b: F.concat(a, b)), "")

    return docs.withColumn(column, F.when(text.rlike(HINT), let(personal_data(text), replaced)).otherwise(text))


def pseudonymized_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table with pseudonyms in place of personal data."""
    return pseudonymize(read_table(spark, source_dir, "documents"), session_key(spark))
