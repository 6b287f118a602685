"""Stand-ins for personal data that keep its form.

A keyed Feistel network permutes each value among the values of its form: a
card number becomes another valid card number, a date another date of its era.
Equal values get equal stand-ins in every document, however their digits are
grouped, so records stay linked. Without the key nobody can tell which value
stood there.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 10
EMAIL = r"(?<![\w.+%-])[\w.+%-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
PHONE = r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\d)"
NATIONAL_PHONE = (
    r"(?<![\w.+/-])(?:(?:[18][ .-]?)?\([2-9]\d{2}\)[ .-]?\d{3}[ .-]?\d{2}[ .-]?\d{2}"
    r"|(?:1[ .-])?[2-9]\d{2}[ .-][2-9]\d{2}[ .-]\d{4}"
    r"|0[1-9](?:\.\d{2}){4}"
    r"|(?=\(?0(?:[ ()/-]{0,2}\d){8})\(?0(?!00)\d{1,4}\)?(?:[ /-]|(?<=\)))\d{2,8}(?:[ -]\d{2,8}){0,3})(?![\w-]|\.\d)"
)
"""Numbers without a country code: an area code in brackets, groups of 3, 3 and 4
digits, or a leading 0 and nine digits at least. Digits without any of these
could be any number and are left."""
COUNTRY_CODE = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
"""Country codes have one digit (1, 7), two, or three."""
TRUNK_CODE = r"^(?:0+|[18](?=\d{10}$))"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
DOT_OR_SLASH_DATE = r"(?<![\d./])\d{2}(?:\.\d{2}\.|/\d{2}/)\d{4}(?![\d/])"
SOCIAL_SECURITY = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
NUMBERS = r"(?<![\w.+-])(?=\d(?:[ -]?\d){13})\d++(?:[ -]\d++(?![\w@]))++"
"""Numbers in a row, of 14 digits at least: a card number may stand among them."""
LAYOUTS = ["4 4 4 4", "4 6 5", "4 6 4", "13,19", "4 4 4 4 3", "6 13"]
"""Digits in each group of a card number, as cards are usually written."""
MARK = "\ufdd0"
"""A code point that Unicode keeps for internal use, so texts have none."""
MARKED_CARD = rf"{MARK}\d[\d -]{{12,22}}{MARK}"
PERSONAL = "|".join([MARKED_CARD, EMAIL, PHONE, ADDRESS, ISO_DATE, DOT_OR_SLASH_DATE, SOCIAL_SECURITY, NATIONAL_PHONE, CARD])

FIRST_DAY = "1901-01-01"
ERA = 10_227
"""Days in 28 years, after which weekdays and leap days repeat (1901 to 2099).
A date stays within its 28 years. 10,227 is 21 times 487."""


def _noise(key: str, turn: Column, value: Column) -> Column:
    """Sixteen hex digits that depend on key, round and value."""
    return F.substring(F.sha2(F.concat_ws("/", F.lit(key), turn, value), 256), 1, 16)


def permute_number(value: Column, high: int, low: int, key: str) -> Column:
    """A keyed permutation of the numbers from 0 to ``high * low - 1``."""

    def turn(state: Column, number: Column) -> Column:
        size = F.when(number % 2 == 1, high).otherwise(low)
        noise = F.conv(F.substring(_noise(key, number, state["b"]), 1, 12), 16, 10).cast("long")
        return F.struct(state["b"].alias("a"), ((state["a"] + noise) % size).alias("b"))

    start = F.struct(F.floor(value / low).cast("long").alias("a"), (value % low).cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["a"] * low + s["b"])


def permute_characters(value: Column, key: str) -> Column:
    """A keyed permutation of the strings of one form: digits stay digits,
    letters keep their case, other characters stay as they are."""

    def moved(half: Column, other: Column, number: Column) -> Column:
        noise = _noise(key, number, other)

        def move(char: Column, place: Column) -> Column:
            by = F.ascii(F.substr(F.sha2(F.concat(noise, place.cast("string")), 256), F.lit(1), F.lit(1))) * 16 + F.ascii(
                F.substr(noise, place % 16 + 1, F.lit(1))
            )
            code = F.ascii(char)
            shifted = F.lit(None).cast("string")
            for first, last in (("0", "9"), ("a", "z"), ("A", "Z")):
                size = ord(last) - ord(first) + 1
                shifted = F.when(char.between(first, last), F.char((code - ord(first) + by) % size + ord(first))).otherwise(shifted)
            return F.coalesce(shifted, char)

        return F.array_join(F.transform(F.split(half, ""), move), "")

    def turn(state: Column, number: Column) -> Column:
        return F.struct(state["b"].alias("a"), moved(state["a"], state["b"], number).alias("b"))

    middle = F.floor(F.length(value) / 2).cast("int")
    start = F.struct(F.substr(value, F.lit(1), middle).alias("a"), F.substr(value, middle + 1).alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: F.concat(s["a"], s["b"]))


def _check_digit(digits: Column) -> Column:
    """The digit that makes ``digits`` followed by it pass the Luhn check."""
    candidates = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string"))
    return F.filter(candidates, lambda d: F.call_function("luhn_check", F.concat(digits, d)))[0]


def _in_form_of(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order by those in ``digits``."""
    parts = F.split(value, r"\d", -1)
    return F.concat_ws("", F.flatten(F.zip_with(parts, F.split(digits, ""), lambda gap, digit: F.array(gap, digit))))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _card(value: Column, key: str) -> Column:
    plain = _digits(value)
    body = permute_characters(F.substr(plain, F.lit(1), F.length(plain) - 1), key)
    return F.when(F.call_function("luhn_check", plain), _in_form_of(value, F.concat(body, _check_digit(body))))


def _phone(value: Column, kept: str, key: str) -> Column:
    """A phone number of the same form; the leading digits ``kept`` stay."""
    plain = _digits(value)
    first = F.regexp_extract(plain, kept, 0)
    return _in_form_of(value, F.concat(first, permute_characters(F.substr(plain, F.length(first) + 1), key)))


def _name(value: Column, key: str) -> Column:
    """The name of an e-mail address. Case doesn't tell people apart, so it
    only decides how the stand-in is written."""
    letters = F.zip_with(F.split(value, ""), F.split(permute_characters(F.lower(value), key), ""), lambda old, new: F.when(old.rlike("[A-Z]"), F.upper(new)).otherwise(new))
    return F.array_join(letters, "")


def _mark_cards_among(numbers: Column) -> Column:
    """``numbers`` with ``MARK`` around each card number in a usual layout."""
    found = []
    for layout in LAYOUTS:
        digits = "[ -]".join(rf"\d{{{n}}}" for n in layout.split())
        found.append(F.regexp_extract_all(numbers, F.lit(rf"(?<!\d)(?=[3-6]|2[2-7])(?=({digits})(?!\d))"), F.lit(1)))
    cards = F.filter(F.array_distinct(F.concat(*found)), lambda card: F.call_function("luhn_check", F.translate(card, " -", "")))
    either = F.concat(F.lit(r"(?<!\d)("), F.array_join(cards, "|"), F.lit(r")(?!\d)"))
    return F.when(F.size(cards) > 0, F.regexp_replace(numbers, either, F.lit(f"{MARK}$1{MARK}"))).otherwise(numbers)


def _mark_cards(text: Column) -> Column:
    """The text with card numbers set apart from other numbers beside them, such
    as a security code or an expiry date."""
    marked = F.transform(F.regexp_extract_all(text, F.lit(NUMBERS), F.lit(0)), _mark_cards_among)
    joined = F.array_join(F.zip_with(F.split(text, NUMBERS, -1), marked, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    return F.when(text.rlike(NUMBERS), joined).otherwise(text)


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("long"))
    new = permute_number(F.aggregate(parts, F.lit(0).cast("long"), lambda a, p: a * 256 + p), 1 << 16, 1 << 16, key)
    octets = [F.shiftright(new, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)]
    return F.when(F.forall(parts, lambda p: p <= 255), F.concat_ws(".", *octets))


def _date(value: Column, form: str, key: str) -> Column:
    day = F.datediff(F.try_to_date(value, form), F.lit(FIRST_DAY).cast("date"))
    new = day - day % ERA + permute_number(day % ERA, 21, 487, key)
    return F.when(day.between(0, 7 * ERA - 1), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), new.cast("int")), form))


def stand_in(value: Column, key: str) -> Column:
    """The stand-in of one value found by ``PERSONAL``, or null if the value
    fails its form's check: a card's check digit, an address part over 255, a
    day that no calendar has, a social security number never issued. A date with
    slashes is read with the month first only if no day-first reading exists."""
    name = F.substring_index(value, "@", 1)
    issued = ~value.rlike("^(000|666|9)|-00-|-0000$")
    return (
        F.when(value.contains("@"), F.concat(_name(name, key), F.substr(value, F.length(name) + 1)))
        .when(value.startswith("+"), _phone(value, COUNTRY_CODE, key))
        .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), _address(value, key))
        .when(value.rlike(r"^\d{4}-\d{2}-\d{2}$"), _date(value, "yyyy-MM-dd", key))
        .when(value.rlike(r"^\d{2}\.\d{2}\.\d{4}$"), _date(value, "dd.MM.yyyy", key))
        .when(value.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.coalesce(_date(value, "dd/MM/yyyy", key), _date(value, "MM/dd/yyyy", key)))
        .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), F.when(issued, permute_characters(value, key)))
        .when(value.rlike(f"^(?:{NATIONAL_PHONE})$"), _phone(value, TRUNK_CODE, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``row`` (the document as it came), ``text`` with stand-ins for e-mail
    names, phone, card and social security numbers, network addresses and
    dates, and ``n_replaced``.

    ``key`` is a secret of the caller; the same key gives the same stand-ins in
    every run. Null, empty and clean texts come back unchanged.
    """
    marked = docs.select(F.struct("*").alias("row"), _mark_cards(F.col("text")).alias("marked"))
    rows = marked.withColumn("found", F.when(F.col("marked").rlike("[0-9@]"), F.regexp_extract_all("marked", F.lit(PERSONAL), F.lit(0))))
    new = rows.withColumn("new", F.transform("found", lambda value: stand_in(F.translate(value, MARK, ""), key)))
    between = F.split("marked", PERSONAL, -1)
    values = F.zip_with("new", "found", lambda new, old: F.coalesce(new, old))
    joined = F.array_join(F.zip_with(between, values, lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    replaced = F.coalesce(F.size(F.filter("new", lambda value: value.isNotNull())), F.lit(0))
    return new.select("row", F.when(F.size("found") > 0, joined).otherwise(F.col("row.text")).alias("text"), F.greatest(replaced, F.lit(0)).cast("long").alias("n_replaced"))
