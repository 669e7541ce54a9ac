"""Format-preserving pseudonyms for personal data in text.

Card numbers, telephone and social security numbers, IP addresses, dates and e-mail addresses are
replaced by values of the same format.  Each replacement is a keyed
permutation (a Feistel network whose round function is a SHA-256 digest), so
equal values get equal pseudonyms in every document, different values
different ones, and nobody without the key can tell the original.  What is
permuted is the value itself: the bare digits, the day, the address in lower
case.  The pseudonym is then written as the value was, so a number with and
without spaces, or a day in two notations, stay linked.

Only valid values count: card numbers must pass the Luhn test (and their
pseudonyms do), IP addresses and dates must exist.  Other numbers stay.
Card numbers are also found between other numbers on the same line.  Dates
with slashes are day/month, or month/day where only that exists.
Everything is built from column expressions.

Defined results: NULL stays NULL, and text without personal data stays as it
is.  Dates outside 1700 to 2099 stay.  In e-mail addresses the part before
the @ changes, in telephone numbers all but the country code.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 8

SSN = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])"
DATE = r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d])"
LOCAL_PHONE = r"(?<!\d)\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?!\d)"
#: How card numbers are written beside other numbers.
CARD_FORMS = (r"\d{13,19}(?!\d)", r"\d{4}([ -])\d{4}\1\d{4}\1\d{4}(?!\d)", r"\d{4}([ -])\d{6}\1\d{4,5}(?!\d)",
              r"\d{4}([ -])(?:\d{4}\1){3}\d{1,3}(?!\d)")
#: No number of a fixed format begins after the next space.
SAME = rf"(?! (?:{SSN}|{DATE}|{LOCAL_PHONE}))"

#: What to look for, in order of precedence (Java regular expressions).  "card" is any row of digits that is long enough.
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,5}\)[ .-]?)?\d{2,5}"
             rf"(?:{SAME}(?! \d{{4}}[ -]?\d{{4}}[ -]?\d{{4}})[ .-]?\d{{2,5}}){{1,4}}(?!\d)|{LOCAL_PHONE}",
    "ssn": SSN,
    "date": DATE,
    "card": rf"(?<![\d-])\d(?:{SAME}[ -]?\d){{12,}}+",
}
ANY = "|".join(PATTERNS.values())
DATE_FORMATS = {r"^\d{4}-": "yyyy-MM-dd", r"\.": "dd.MM.yyyy", r"/(?:1[3-9]|[23]\d)/": "MM/dd/yyyy", "/": "dd/MM/yyyy"}
#: Country codes of telephone numbers: one digit, two, or three.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: Days from 1700-01-01 to 2099-12-31 are a whole calendar cycle: 189 * 773.
CYCLE = (189, 773)


def _noise(key: str, kind: str, turn: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("\n", F.lit(key), F.lit(kind), turn.cast("string"), value.cast("string")), 256)


def _number(digest: Column, at: Column | int, digits: int) -> Column:
    """Some hexadecimal digits of a digest as a number."""
    at = F.lit(at) if isinstance(at, int) else at
    return F.conv(digest.substr(at + 1, F.lit(digits)), 16, 10).cast("long")


def _shift(text: Column, digest: Column) -> Column:
    """Move every digit and letter within its own kind; all else stays."""
    def moved(char: Column, at: Column) -> Column:
        code, by = F.ascii(char), _number(digest, (at * 3) % 60, 4)
        within = lambda first, size: F.chr(F.lit(first) + (code - first + by) % size)
        return (F.when(code.between(48, 57), within(48, 10)).when(code.between(97, 122), within(97, 26))
                .when(code.between(65, 90), within(65, 26)).otherwise(char))
    return F.array_join(F.transform(F.split(text, ""), moved), "")


def permute_text(text: Column, key: str, kind: str) -> Column:
    """A keyed permutation of all texts with the same pattern of digits, letters and signs."""
    half = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(text.substr(F.lit(1), half).alias("a"), text.substr(half + 1, F.length(text)).alias("b"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), start,
        lambda s, turn: F.struct(s["b"].alias("a"), _shift(s["a"], _noise(key, kind, turn, s["b"])).alias("b")),
        lambda s: F.concat(s["a"], s["b"]))


def permute_digits(value: Column, key: str, kind: str) -> Column:
    """A keyed permutation of the digits alone; the signs between them stay where they are."""
    return written_like(value, permute_text(F.regexp_replace(value, "[^0-9]", ""), key, kind))


def written_like(value: Column, digits: Column) -> Column:
    """As many digits as a value has, with its signs between them."""
    signs = F.split(value, "[0-9]", -1)
    return F.array_join(F.transform(signs, lambda sign, i: F.concat(sign, digits.substr(i + 1, F.lit(1)))), "")


def permute_number(number: Column, sizes: tuple[int, int], key: str, kind: str) -> Column:
    """A keyed permutation of the numbers below the product of two sizes."""
    high, low = (F.lit(size).cast("long") for size in sizes)
    start = F.struct(F.floor(number / low).cast("long").alias("a"), F.pmod(number, low).cast("long").alias("b"))

    def turned(s: Column, turn: Column) -> Column:
        a = (s["a"] + _number(_noise(key, kind + "a", turn, s["b"]), 0, 12)) % high
        return F.struct(a.alias("a"), ((s["b"] + _number(_noise(key, kind + "b", turn, a), 0, 12)) % low).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turned, lambda s: s["a"] * low + s["b"])


def _luhn(digits: Column) -> Column:
    """The Luhn sum; valid numbers have a multiple of ten."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(c == "", 0).otherwise(
        (F.ascii(c) - 48) * (1 + i % 2) - F.when((i % 2 == 1) & (c > "4"), 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v)


def _is_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    return F.when(F.length(digits).between(13, 19), _luhn(digits) % 10 == 0).otherwise(False)


def _card(value: Column, key: str) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    body = permute_text(digits.substr(F.lit(1), F.length(digits) - 1), key, "card")
    checked = F.transform(F.array(body), lambda b: F.concat(
        b, F.pmod(-_luhn(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))
    return F.get(F.transform(checked, lambda number: written_like(value, number)), F.lit(0))


def _cards_among(numbers: Column, key: str) -> Column:
    """A row of numbers with the card numbers in it replaced; where two overlap, the first counts."""
    groups = F.split(numbers, "(?<=[ -])")

    def card_at(first: Column) -> Column:
        ahead = F.array_join(F.slice(groups, first + 1, 5), "")
        card = F.get(F.filter(F.array(*(F.regexp_extract(ahead, f"^{form}", 0) for form in CARD_FORMS)), _is_card), F.lit(0))
        return F.struct(first.alias("first"), card.alias("card"))
    found = F.filter(F.transform(F.sequence(F.lit(0), F.size(groups) - 1), card_at), lambda c: c["card"].isNotNull())
    placed = F.transform(found, lambda c: F.struct(
        c["first"].alias("first"), (c["first"] + F.size(F.split(c["card"], "[ -]"))).alias("next"), c["card"].alias("card")))
    none = F.array().cast("array<struct<first: int, next: int, card: string>>")
    after = lambda cards, i: F.coalesce(F.get(cards, i)["next"], F.lit(0))
    apart = F.aggregate(placed, none, lambda kept, c: F.when(
        c["first"] >= after(kept, F.size(kept) - 1), F.concat(kept, F.array(c))).otherwise(kept))

    def woven(cards: Column) -> Column:
        part = lambda first, end: F.array_join(F.slice(groups, first + 1, end - first), "")
        pieces = F.transform(cards, lambda c, i: F.concat(
            part(after(cards, i - 1), c["first"]), _card(c["card"], key),
            F.regexp_extract(F.get(groups, c["next"] - 1), "[ -]$", 0)))
        return F.concat(F.array_join(pieces, ""), part(after(cards, F.size(cards) - 1), F.size(groups)))
    return F.get(F.transform(F.array(apart), woven), F.lit(0))


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = reduce(lambda total, i: total * 256 + F.get(parts, F.lit(i)).cast("long"), range(4), F.lit(0).cast("long"))
    mapped = F.transform(F.array(permute_number(number, (65536, 65536), key, "ip")), lambda n: F.concat_ws(
        ".", *(F.shiftright(n, 8 * i).bitwiseAND(F.lit(255)).cast("string") for i in (3, 2, 1, 0))))
    return F.get(mapped, F.lit(0))


def _date(value: Column, key: str) -> Column:
    """Another day, in the same notation.

    Days up to the 12th move among themselves, as do later ones, so a
    month/day date never turns into what reads as a day/month date.
    """
    first, days = F.lit("1700-01-01").cast("date"), CYCLE[0] * CYCLE[1]
    to_date = lambda n: F.date_add(first, n.cast("int"))
    late = lambda n: F.day(to_date(n)) > 12
    on = lambda n: permute_number(n, CYCLE, key, "date")
    in_notation = lambda make: F.coalesce(*(F.when(value.rlike(sign), make(pattern)) for sign, pattern in DATE_FORMATS.items()))
    since = F.datediff(in_notation(lambda pattern: F.try_to_timestamp(value, F.lit(pattern)).cast("date")), first).cast("long")
    moved = F.transform(F.array(since), lambda day: F.aggregate(
        F.sequence(F.lit(1), F.lit(64)), on(day), lambda n, _: F.when(late(n) == late(day), n).otherwise(on(n))))
    written = F.transform(moved, lambda n: in_notation(lambda pattern: F.date_format(to_date(n), pattern)))
    return F.when(since.between(0, days - 1), F.get(written, F.lit(0))).otherwise(value)


def _name(value: Column, key: str) -> Column:
    """The part of an address before the @, whose capitals make no difference."""
    moved = F.split(permute_text(F.lower(value), key, "email"), "")
    return F.array_join(F.zip_with(F.split(value, ""), moved, lambda old, new: F.when(
        old.rlike("[A-Z]"), F.upper(new)).otherwise(new)), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``ANY`` has found."""
    email = F.concat(_name(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))
    country = F.regexp_extract(value, COUNTRY, 0)
    phone = F.concat(country, permute_digits(value.substr(F.length(country) + 1, F.length(value)), key, "phone"))
    is_a = lambda kind: value.rlike(f"^(?:{PATTERNS[kind]})$")
    return (F.when(is_a("email"), email).when(is_a("ip"), _ip(value, key)).when(is_a("phone"), phone)
            .when(is_a("ssn"), permute_text(value, key, "ssn")).when(is_a("date"), _date(value, key))
            .when(_is_card(value), _card(value, key)).otherwise(_cards_among(value, key)))


def pseudonymize(text: Column, key: str) -> Column:
    """The text with all personal data replaced."""
    between = F.split(text, ANY, -1)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), 0), lambda v: pseudonym(v, key))
    woven = F.zip_with(between, values, lambda rest, value: F.concat(rest, F.coalesce(value, F.lit(""))))
    return F.when(text.rlike("[0-9@]"), F.array_join(woven, "")).otherwise(text)
