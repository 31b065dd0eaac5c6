"""Keyed pseudonyms for personal numbers, dates and addresses, in their own format.

A value is replaced by another of the same format, chosen by a keyed Feistel
network: the digits or letters are split in two halves, and in turn each half
is shifted by amounts that depend on the key and the other half. Every step
can be undone, so different values never get the same pseudonym, and equal
values get the same one in every document, however they are punctuated.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROUNDS = 10

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){0,126}\.[A-Za-z]{2,}"
IP_ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\w|\.\d)"
DATE = (r"(?<![\w.-])(?:(?:19|20)\d\d(?<first>[-/.])[01]\d\k<first>[0-3]\d|[0-3]?\d(?<last>[-/.])[0-3]?\d\k<last>(?:19|20)\d\d)"
        r"(?!(?!T\d)\w|-|\.\d)")
#: Card numbers as they are printed: unbroken, 4-4-4-4, or 4-6-5 and 4-6-4.
PRINTED_CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\w|\.\d)"
#: Any other grouping of as many digits.
GROUPED_CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?!\w|[.-]\d)"
#: No country code is the beginning of another, so a number has the same one however it is punctuated.
COUNTRY = r"\+(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
#: Three, three and four digits, or any grouping after a country code; a card number that follows is not part of it,
#: but other digits after a single space or mark are, as the grouping doesn't tell where the number ends.
PHONE = (r"(?<![\w.-])(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
         rf"|{COUNTRY}(?:\(\d{{1,5}}\)[ .-]?)?\d(?:(?![ .-]{PRINTED_CARD})[ ./-]?\d){{5,12}})(?!\w|[.-]\d)")

#: Dates from 1900 to 2099 as two digits of a mixed-radix number: 319 x 229 days.
FIRST_DAY, DAY_RADICES = "1900-01-01", (319, 229)


def _valid_card(value: Column) -> Column:
    digits = F.regexp_replace(value, "[ -]", "")
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def personal_values(text: Column) -> Column:
    """The pattern of the personal values in ``text``, which names its valid card numbers.

    Only the check digit tells where a card number begins and ends among other
    numbers, so every place where one could begin is tried. Digits in an unusual
    grouping count as a card number only if there is no printed one among them.
    """
    printed_in = lambda value: F.filter(F.regexp_extract_all(value, F.lit(rf"(?<![\w.])(?=({PRINTED_CARD}))\d"), F.lit(1)), _valid_card)
    printed = printed_in(text)
    other = F.filter(F.regexp_extract_all(text, F.lit(GROUPED_CARD), F.lit(0)), lambda value: _valid_card(value) & (F.size(printed_in(value)) == 0))
    one_of = lambda cards: F.when(F.size(cards) > 0, F.concat(F.lit(r"(?<![\w.])(?:"), F.array_join(F.array_distinct(cards), "|"), F.lit(r")(?!\w|\.\d)")))
    return F.concat_ws("|", F.lit(EMAIL), one_of(printed), F.lit("|".join([IP_ADDRESS, DATE, PHONE])), one_of(other))


def _shift(half: Column, other: Column, key: str, step: Column) -> Column:
    """Each value of ``half`` (v below its radix r) moved by an amount that key, step, place and the other half decide."""
    seed = F.concat_ws(",", F.lit(key), step.cast("string"), F.array_join(F.transform(other, lambda x: x["v"].cast("string")), ","))

    def moved(x: Column, i: Column) -> Column:
        amount = F.conv(F.substring(F.sha2(F.concat_ws("/", seed, i.cast("string")), 256), 1, 12), 16, 10).cast("long")
        return F.struct(F.pmod(x["v"] + amount, x["r"]).alias("v"), x["r"].alias("r"))

    return F.transform(half, moved)


def permuted(digits: Column, key: str) -> Column:
    """A keyed permutation of arrays of (v, r): every v stays below its radix r."""
    middle = F.floor(F.size(digits) / 2).cast("int")
    start = F.struct(F.slice(digits, 1, middle).alias("a"), F.slice(digits, middle + 1, F.size(digits)).alias("b"))

    def step(state: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, _shift(state["a"], state["b"], key, i)).otherwise(state["a"]).alias("a"),
            F.when(even, state["b"]).otherwise(_shift(state["b"], state["a"], key, i)).alias("b"))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda s: F.concat(s["a"], s["b"]))


def _digit(value: Column, radix: int | Column) -> Column:
    return F.struct(value.cast("long").alias("v"), (F.lit(radix) if isinstance(radix, int) else radix).cast("long").alias("r"))


def _symbols(value: Column) -> Column:
    """Letters and digits of ``value``, lower-cased, as values of radix 26 and 10."""
    symbols = F.filter(F.split(F.lower(value), ""), lambda c: c.rlike("^[0-9a-z]$"))
    return F.transform(symbols, lambda c: F.when(c < "a", _digit(F.ascii(c) - 48, 10)).otherwise(_digit(F.ascii(c) - 97, 26)))


def _characters(symbols: Column) -> Column:
    return F.transform(symbols, lambda x: F.char(x["v"] + F.when(x["r"] == 10, 48).otherwise(97)))


def _refilled(template: Column, characters: Column) -> Column:
    """``template`` with its letters and digits replaced by ``characters``, one by one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("used"))

    def put(done: Column, c: Column) -> Column:
        own = c.rlike("^[0-9A-Za-z]$")
        return F.struct(F.concat(done["text"], F.when(own, F.get(characters, done["used"])).otherwise(c)).alias("text"),
                        (done["used"] + own.cast("int")).alias("used"))

    return F.aggregate(F.split(template, ""), start, put, lambda done: done["text"])


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by :func:`personal_values`; values that fail their check stay.

    E-mail addresses keep their domain, phone numbers their country code, and
    card numbers their first digit; a card number's check digit stays valid.
    Dates are read day first unless only month first makes one.
    """
    whole = lambda pattern: value.rlike(f"^(?:{pattern})\\z")
    is_email, is_ip, is_phone = F.contains(value, F.lit("@")), whole(IP_ADDRESS), whole(PHONE)
    read = lambda order: F.try_to_timestamp(F.regexp_replace(value, "[/.]", "-"), F.lit(order)).cast("date")
    month_first = read("y-M-d").isNull() & read("d-M-y").isNull()
    day = F.coalesce(*map(read, ("y-M-d", "d-M-y", "M-d-y")))
    is_date = whole(DATE) & day.isNotNull()
    digits = F.regexp_replace(value, "[^0-9]", "")
    is_card = ~is_email & _valid_card(value)

    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    country = F.regexp_extract(value, f"^({COUNTRY})?", 1)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    days = F.date_diff(day, F.lit(FIRST_DAY).cast("date"))
    units = F.when(is_email, _symbols(local)).when(is_ip, F.transform(F.split(value, "\\."), lambda n: _digit(n, 256))).when(
        is_date, F.array(_digit(F.floor(days / DAY_RADICES[1]), DAY_RADICES[0]), _digit(days % DAY_RADICES[1], DAY_RADICES[1]))).when(
        is_phone, _symbols(number)).when(is_card, _symbols(F.substring(digits, F.lit(2), F.length(digits) - 2)))

    def date_of(new: Column) -> Column:
        return F.date_add(F.lit(FIRST_DAY).cast("date"), (F.get(new, 0)["v"] * DAY_RADICES[1] + F.get(new, 1)["v"]).cast("int"))

    # A date that only month first makes gets another of that kind, which no date written day first can get.
    again = lambda new, _: F.when(F.dayofmonth(date_of(new)) > 12, new).otherwise(permuted(new, key))
    moved = F.when(is_date & month_first, F.aggregate(F.sequence(F.lit(1), F.lit(60)), permuted(units, key), again)).otherwise(permuted(units, key))

    def written(new: Column) -> Column:
        text = _characters(new)
        short = value.rlike(r"(?<!\d)\d(?!\d)")
        form = lambda order: F.date_format(date_of(new), order)
        date = F.when(value.rlike(r"^\d{4}"), form("yyyy-MM-dd")).when(month_first & short, form("M-d-yyyy")).when(
            month_first, form("MM-dd-yyyy")).when(short, form("d-M-yyyy")).otherwise(form("dd-MM-yyyy"))
        mark = F.regexp_extract(value, "([-/.])", 1)
        body = F.concat(F.substring(digits, 1, 1), F.array_join(text, ""))
        checked = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]), lambda d: F.call_function("luhn_check", F.concat(body, d)))
        return F.when(is_email, F.concat(_refilled(local, text), F.lit("@"), domain)).when(
            is_ip, F.array_join(F.transform(new, lambda x: x["v"].cast("string")), ".")).when(
            is_date, F.regexp_replace(date, F.lit("-"), mark)).when(
            is_phone, F.concat(country, _refilled(number, text))).otherwise(
            _refilled(value, F.split(F.concat(body, F.get(checked, 0)), "")))

    # A one-element transform binds the permuted values to a name, so they are computed once.
    return F.when(units.isNull(), value).otherwise(F.get(F.transform(F.array(moved), written), 0))


def pseudonymised(text: Column, key: str) -> Column:
    """(text, found, changed): the text with its personal values replaced, how many were found, and how many replaced.

    ``key`` is secret: who has it can undo the pseudonyms. Null stays null.
    """
    def replaced(pattern: Column) -> Column:
        values = F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda value: F.struct(value.alias("old"), pseudonym(value, key).alias("new")))

        def joined(values: Column) -> Column:
            pieces = F.zip_with(F.split(text, pattern, -1), values, lambda gap, value: F.concat(gap, F.coalesce(value["new"], F.lit(""))))
            changed = F.size(F.filter(values, lambda value: value["old"] != value["new"]))
            return F.struct(F.array_join(pieces, "").alias("text"), F.size(values).alias("found"), changed.alias("changed"))

        # Bound to a name, so that each pseudonym is worked out once.
        return F.get(F.transform(F.array(values), joined), 0)

    unchanged = F.struct(text.alias("text"), F.lit(0).alias("found"), F.lit(0).alias("changed"))
    return F.when(text.rlike("[0-9@]"), F.get(F.transform(F.array(personal_values(text)), replaced), 0)).otherwise(unchanged)
