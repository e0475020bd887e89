"""Format-preserving pseudonyms for personal data.

Card numbers, phone numbers, social security numbers, IP addresses, dates and
e-mail addresses are found by their form and validated.  A valid one is taken
apart into numbers below fixed limits, and a keyed Feistel network permutes
these.  So the pseudonym has the same form, passes the same validation, and is
the same for equal values in all documents, while no two values share one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm import frames
from touchline.llm.frames import let

ROUNDS = 8

#: A host name has at most 127 labels; the bound also keeps the pattern's recursion short.
EMAIL = r"(?<![\w.%+-])[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,125}\.[A-Za-z]{2,24}(?![\w-])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
#: Ten digits with or without a 1 before them, a country code after a plus, or an area code in brackets.
PHONE = (
    r"(?<![\w.])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9](?:[ ./()-]{0,3}\d){6,14}|\(\d{2,5}\)(?:[ ./-]?\d){5,10})(?![\w-])"
)
COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
SSN = r"(?<![\w.-])\d{3}-\d{2}-\d{4}(?![\w-])"
ADDRESS = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)"
DATE = r"(?<![\w./-])(?:\d{4}-\d\d-\d\d|\d\d/\d\d/\d{4}|\d\d\.\d\d\.\d{4})(?![\w/-])"
ANY = "|".join((EMAIL, PHONE, SSN, ADDRESS, DATE, CARD))

#: Letters and digits by the alphabet that each is permuted in.
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def permute(numbers: Column, limits: Column, key: str) -> Column:
    """A keyed permutation of lists of numbers, the i-th from 0 below the i-th limit.

    Each round shifts one half of the list by amounts hashed from the other.
    """
    half = F.ceil(F.size(limits) / 2)

    def one_round(state: Column, turn: Column) -> Column:
        first = turn % 2 == 0
        rest = F.when(first, F.slice(state, half + 1, F.size(limits))).otherwise(F.slice(state, F.lit(1), half))
        digest = F.sha2(F.concat_ws("|", F.lit(key), turn, F.array_join(rest, ",")), 256)

        def shift(number: Column, i: Column, digest: Column) -> Column:
            moved = F.pmod(number + F.pmod(F.xxhash64(digest, i), F.get(limits, i)), F.get(limits, i))
            return F.when((i < half) == first, moved).otherwise(number)

        return let(digest, lambda d: F.transform(state, lambda number, i: shift(number, i, d)))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), numbers, one_round)


def longs(*values: Column | int) -> Column:
    return F.array(*[(F.lit(v) if isinstance(v, int) else v).cast("long") for v in values])


def permute_characters(value: Column, key: str) -> Column:
    """Digits, lower-case and upper-case letters permuted among their like; the rest stays."""
    def alphabet(c: Column) -> Column:
        return F.when(c.rlike("[0-9]"), ALPHABETS[0]).when(c.rlike("[a-z]"), ALPHABETS[1]).when(c.rlike("[A-Z]"), ALPHABETS[2]).otherwise(c)

    def build(chars: Column) -> Column:
        sets = F.transform(chars, lambda c: alphabet(c))
        limits = F.transform(sets, lambda s: F.length(s).cast("long"))
        numbers = F.zip_with(sets, chars, lambda s, c: (F.instr(s, c) - 1).cast("long"))
        moved = let(limits, lambda m: permute(numbers, m, key))
        return F.array_join(F.zip_with(sets, moved, lambda s, n: F.substr(s, (n + 1).cast("int"), F.lit(1))), "")

    return let(F.split(value, "(?!^)(?!$)"), build)


def digits(value: Column, start: int, n: int) -> Column:
    return F.substring(value, start, n).cast("long")


def padded(number: Column, width: int) -> Column:
    return F.lpad(number.cast("string"), width, "0")


def luhn(number: Column) -> Column:
    return F.call_function("luhn_check", number)


def laid_out(value: Column, new: Column) -> Column:
    """The digits ``new`` in place of those of ``value``, between the same separators."""
    nth = lambda i: F.length(F.regexp_replace(F.left(value, i + 1), r"\D", ""))
    chars = F.split(value, "(?!^)(?!$)")
    return F.array_join(F.transform(chars, lambda c, i: F.when(c.rlike("[0-9]"), F.substr(new, nth(i), F.lit(1))).otherwise(c)), "")


def card(value: Column, key: str) -> Column:
    """The issuer's first digit stays; the last is chosen to pass the check sum."""

    def moved(bare: Column) -> Column:
        inner = permute_characters(F.substr(bare, F.lit(2), F.length(bare) - 2), key + "card")
        tens = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: d.cast("string"))
        last = lambda body: F.filter(tens, lambda d: luhn(F.concat(body, d)))[0]
        return let(F.concat(F.left(bare, F.lit(1)), inner), lambda body: F.concat(body, last(body)))

    new = lambda bare: F.when(luhn(bare), let(moved(bare), lambda n: laid_out(value, n))).otherwise(value)
    return let(F.regexp_replace(value, "[ -]", ""), new)


def phone(value: Column, key: str) -> Column:
    """A country code stays.  Area and exchange codes of ten digits keep to 2 to 9, or to 0 and 1, at their start."""

    def ten(bare: Column) -> Column:
        area, exchange = digits(bare, 1, 3), digits(bare, 4, 3)
        least = lambda code: F.when(code >= 200, 200).otherwise(0)
        many = lambda code: F.when(code >= 200, 800).otherwise(200)
        parts = longs(area - least(area), exchange - least(exchange), digits(bare, 7, 4))
        return let(
            permute(parts, longs(many(area), many(exchange), 10_000), key + "phone"),
            lambda p: F.concat(padded(p[0] + least(area), 3), padded(p[1] + least(exchange), 3), padded(p[2], 4)),
        )

    def moved(bare: Column) -> Column:
        abroad = value.startswith("+")
        american = F.when(abroad, bare.rlike(r"^1\d{10}$")).otherwise(bare.rlike(r"^1?\d{10}$"))
        code = F.when(american, F.left(bare, F.length(bare) - 10)).when(abroad, F.regexp_extract(bare, f"^(?:{COUNTRY})", 0)).otherwise("")
        rest = F.substr(bare, F.length(code) + 1)
        return F.concat(code, F.when(american, let(rest, ten)).otherwise(permute_characters(rest, key + "phone")))

    return let(F.regexp_replace(value, r"\D", ""), lambda bare: let(moved(bare), lambda new: laid_out(value, new)))


def ssn(value: Column, key: str) -> Column:
    """Area 001 to 899 without 666, group and serial above zero, as issued."""
    area, group, serial = digits(value, 1, 3), digits(value, 5, 2), digits(value, 8, 4)
    parts = longs(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    found = let(
        permute(parts, longs(898, 99, 9_999), key + "ssn"),
        lambda p: F.concat_ws("-", padded(p[0] + 1 + (p[0] >= 665).cast("long"), 3), padded(p[1] + 1, 2), padded(p[2] + 1, 4)),
    )
    return F.when(valid, found).otherwise(value)


def address(value: Column, key: str) -> Column:
    octets = F.transform(F.split(value, "\\."), lambda o: o.cast("long"))
    found = F.array_join(permute(octets, longs(256, 256, 256, 256), key + "address"), ".")
    return F.when(F.forall(octets, lambda o: o < 256), found).otherwise(value)


def date(value: Column, key: str) -> Column:
    """Another day of the same century, the same for a date in all ways to write it.

    Between slashes the month comes first, or the day if there is no such month.
    Days after the 12th stay after it, so that the pseudonym is read the same way.
    """
    read = lambda *forms: F.coalesce(*[F.try_to_timestamp(value, F.lit(f)) for f in forms]).cast("date")
    day_first = value.contains("/") & read("MM/dd/yyyy").isNull()
    day = read("yyyy-MM-dd", "MM/dd/yyyy", "dd.MM.yyyy", "dd/MM/yyyy")

    def moved(day: Column) -> Column:
        start = F.make_date((F.floor(F.year(day) / 100) * 100).cast("int"), F.lit(1), F.lit(1))
        late = F.dayofmonth(day) > 12
        first, days = F.when(late, 13).otherwise(1), F.when(late, 19).otherwise(12)
        month = lambda p: F.add_months(start, p[0].cast("int"))
        exists = lambda p: p[1] + first <= F.dayofmonth(F.last_day(month(p)))
        move = lambda p: permute(p, longs(1200, days), key + "date")
        # A 31st of February is moved on until there is such a day; one in 34 is none.
        place = longs(F.pmod(F.year(day), F.lit(100)) * 12 + F.month(day) - 1, F.dayofmonth(day) - first)
        again = lambda p, _: F.when(exists(p), p).otherwise(let(p, move))
        found = F.aggregate(F.sequence(F.lit(1), F.lit(40)), move(place), again)
        return let(found, lambda p: F.date_add(month(p), (p[1] + first - 1).cast("int")))

    found = F.date_format(let(day, moved), "yyyy-MM-dd")
    y, m, d = F.substring(found, 1, 4), F.substring(found, 6, 2), F.substring(found, 9, 2)
    written = F.when(value.contains("-"), found).when(day_first, F.concat_ws("/", d, m, y)).when(value.contains("/"), F.concat_ws("/", m, d, y)).otherwise(F.concat_ws(".", d, m, y))
    return F.when(day.isNotNull() & (F.year(day) > 0), written).otherwise(value)


def email(value: Column, key: str) -> Column:
    """The name is permuted, the domain stays."""
    at = F.instr(value, "@")
    return F.concat(permute_characters(F.left(value, at - 1), key + "email"), F.substr(value, at))


FORMS: list[tuple[str, Callable[[Column, str], Column]]] = [
    (EMAIL, email), (PHONE, phone), (SSN, ssn), (ADDRESS, address), (DATE, date), (CARD, card),
]


def pseudonym(value: Column, key: str) -> Column:
    found = F.when(F.lit(False), value)
    for pattern, replace in FORMS:
        found = found.when(value.rlike(f"^(?:{pattern})$"), replace(value, key))
    return found.otherwise(value)


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all else stays.

    Whoever has ``key`` can tell which pseudonym a value gets.
    """
    found = F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0))
    between = F.split(F.col(text), ANY, -1)

    def replaced(values: Column) -> Column:
        new = F.concat(F.transform(values, lambda v: pseudonym(v, key)), F.array(F.lit("")))
        return F.array_join(F.flatten(F.zip_with(between, new, lambda b, v: F.array(b, v))), "")

    changed = let(found, lambda values: F.when(F.size(values) > 0, replaced(values)).otherwise(F.col(text)))
    return docs.select(*[(changed if c == text else F.col(f"`{c}`")).alias(c) for c in docs.columns])


def private_documents(spark: SparkSession, root: str, key: str = "touchline") -> DataFrame:
    """All documents with personal data under pseudonyms."""
    return pseudonymize(frames.documents(spark, root), key)
