"""Format-preserving pseudonyms for personal numbers, dates and addresses in text.

Every value that passes its check is replaced by another valid value of the
same format.  The replacement is a keyed permutation (a Feistel network), so a
value gets the same pseudonym in every document and two values never share
one, and no table of values is kept.  Everything is a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.sharding import permute

# What is looked for.  Starts are anchored and repeats bounded, so long runs of signs stay cheap.
EMAIL = r"(?<![\w.%+-])[\w.%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
ADDRESS = r"(?<!\d|\d\.)\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)"
ISO_DATE = r"(?<!\d|\d-)\d{4}-\d{2}-\d{2}(?!\d|-\d)"
DAY_FIRST_DATE = r"(?<!\d|\d[./])\d{2}[./]\d{2}[./]\d{4}(?!\d)"
PHONE = r"(?<!\d)(?:\+?1[ .-]?)?\(?[2-9]\d{2}\)?[ .-]?[2-9]\d{2}[ .-]?\d{4}(?!\d)"
SOCIAL = r"(?<!\d|\d-)\d{3}-\d{2}-\d{4}(?!\d|-\d)"
UNBROKEN_CARD = r"(?<!\d)\d{13,19}(?!\d)"
# Digits printed in groups; the first that fits and passes its checksum counts.
CARD_GROUPS = [(4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4)]
# Any other grouping, as long as no further number stands next to it.
LONE_CARD = r"(?<!\d|\d[ -])\d(?:[ -]?\d){12,18}(?![ -]?\d)"
# First digits that card issuers use most.
USUAL_START = "^(?:[3-6]|2[2-7])"
PATTERNS = {"email": EMAIL, "address": ADDRESS, "iso_date": ISO_DATE, "day_first_date": DAY_FIRST_DATE,
            "social": SOCIAL, "card": r"\d(?:[ -]?\d){12,18}", "phone": PHONE}

ROUNDS = 8
# Dates move within these two centuries.
FIRST_DAY, DAYS = "1900-01-01", 73049


def _number(*parts: Column) -> Column:
    """A BIGINT from the SHA-256 of the parts."""
    digest = F.sha2(F.concat_ws("|", *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def _shifted(half: Column, digest: Column, from_two: tuple[int, ...] = ()) -> Column:
    """Move every letter and digit of ``half`` around its alphabet by an amount from the digest.

    Digits at the places ``from_two`` keep to 2 to 9.
    """

    def move(c: Column, i: Column) -> Column:
        amount = F.conv(F.substring(digest, F.pmod(i * 4, F.lit(60)).cast("int") + 1, F.lit(4)), 16, 10).cast("int")
        code = F.ascii(c)

        def around(low: int, count: int) -> Column:
            return F.char(F.lit(low) + F.pmod(code - low + amount, F.lit(count)))

        digit = around(48, 10)
        if from_two:
            digit = F.when(i.isin(*from_two) & (code >= 50), around(50, 8)).otherwise(digit)
        return (F.when(code.between(48, 57), digit).when(code.between(97, 122), around(97, 26))
                .when(code.between(65, 90), around(65, 26)).otherwise(c))

    return F.array_join(F.transform(F.split(half, ""), move), "")


def permute_text(text: Column, key: str, from_two: tuple[int, ...] = ()) -> Column:
    """A keyed permutation of strings that keeps length, letter case, digits and other signs.

    The halves take turns: each is shifted by a digest of the key and the other half.
    ``from_two`` names places in the first half.
    """
    middle = F.ceil(F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), middle).alias("a"),
                      F.substring(text, middle + 1, F.length(text)).alias("b"))

    def one_round(s: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), i.cast("string"), F.when(i % 2 == 1, s.b).otherwise(s.a)), 256)
        return F.when(i % 2 == 1, F.struct(_shifted(s.a, digest, from_two).alias("a"), s.b.alias("b"))).otherwise(
            F.struct(s.a.alias("a"), _shifted(s.b, digest).alias("b")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), halves, one_round, lambda s: F.concat(s.a, s.b))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refilled(shape: Column, digits: Column) -> Column:
    """Put new digits, in order, where ``shape`` has digits."""
    return F.aggregate(
        F.split(shape, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
        lambda s, c: F.when(c.rlike(r"^\d$"), F.struct(
            F.concat(s.out, F.substring(digits, s.next, F.lit(1))).alias("out"), (s.next + 1).alias("next")))
        .otherwise(F.struct(F.concat(s.out, c).alias("out"), s.next.alias("next"))),
        lambda s: s.out)


def luhn_sum(digits: Column) -> Column:
    """The checksum of a card number; 0 modulo 10 for a valid one."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
        i % 2 == 1, c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)).otherwise(c.cast("int")))
    return F.aggregate(doubled, F.lit(0), lambda a, d: a + d)


def _valid_card(value: Column) -> Column:
    return luhn_sum(_digits(value)) % 10 == 0


def grouped_cards(text: Column) -> Column:
    """The valid card numbers of a text that are written in groups of digits.

    Every group is tried as a start, so numbers before and after a card don't hide it.
    Where two overlap, one with the first digits of a usual issuer is preferred.
    """
    # A digit is asked for first, which passes over other signs quickly.
    shapes = ["[ -]".join(rf"\d{{{n}}}" for n in sizes) for sizes in CARD_GROUPS]
    tried = F.concat(*[F.regexp_extract_all(text, F.lit(rf"(?=({shape})(?!\d))(?<!\d)"), F.lit(1)) for shape in shapes])

    def hidden(card: Column, cards: Column) -> Column:
        """Whether a likelier card begins inside this one."""
        return ~card.rlike(USUAL_START) & F.exists(cards, lambda other: other.rlike(USUAL_START) & F.exists(
            F.sequence(F.lit(5), F.length(card) - 3), lambda n: F.startswith(F.concat(F.substring(card, F.lit(1), n), other), card)))

    valid = F.filter(F.array_distinct(tried), _valid_card)
    usual = F.filter(valid, lambda card: ~hidden(card, valid))
    others = "|".join([UNBROKEN_CARD, SOCIAL, ISO_DATE, PHONE])
    lone = F.filter(F.regexp_extract_all(text, F.lit(LONE_CARD), F.lit(0)), lambda run: ~run.rlike(others) & _valid_card(run)
                    & ~F.exists(valid, lambda card: F.contains(run, card)))
    return F.when(text.rlike(r"\d[ -]\d"), F.concat(usual, F.array_distinct(lone))).otherwise(F.array().cast("array<string>"))


def _any(cards: Column) -> Column:
    """The pattern of all values in a text with these grouped cards."""
    grouped = F.when(F.size(cards) > 0, F.concat(F.lit(r"(?=\d)(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(r")(?!\d)|"))).otherwise("")
    first = "|".join([EMAIL, ADDRESS, ISO_DATE, DAY_FIRST_DATE, SOCIAL, UNBROKEN_CARD])
    return F.concat(F.lit(first + "|"), grouped, F.lit(PHONE))


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    check = F.pmod(10 - luhn_sum(F.concat(body, F.lit("0"))) % 10, F.lit(10))
    return _refilled(value, F.concat(body, check.cast("string")))


def _phone(value: Column, key: str) -> Column:
    digits = _digits(value)
    country = F.length(digits) - 10
    new = permute_text(F.substring(digits, country + 1, F.lit(10)), key, from_two=(0, 3))
    return _refilled(value, F.concat(F.substring(digits, F.lit(1), country), new))


def _date(value: Column, pattern: str, key: str) -> Column:
    """Another day in the same format; null for what is no day of the two centuries."""
    day = F.datediff(F.try_to_date(value, pattern), F.lit(FIRST_DAY).cast("date"))
    moved = permute(day.cast("bigint"), DAYS, key, _number)
    return F.when(day.between(0, DAYS - 1), F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), moved.cast("int")), pattern))


def _address(value: Column, key: str) -> Column:
    """Another IPv4 address; null if a part is above 255."""
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("bigint"))
    number = F.aggregate(parts, F.lit(0).cast("bigint"), lambda a, p: a * 256 + p)
    moved = permute(number, 1 << 32, key, _number)
    octets = [F.pmod(F.floor(moved / (1 << shift)), F.lit(256)).cast("string") for shift in (24, 16, 8, 0)]
    return F.when(F.array_max(parts) <= 255, F.concat_ws(".", *octets))


def pseudonym(value: Column, key: str) -> Column:
    """Struct (kind, value) for one match; kind is null and the value unchanged if it fails its check."""
    def whole(name: str) -> Column:
        return value.rlike(f"^(?:{PATTERNS[name]})$")

    at = F.instr(value, "@")
    new = [
        ("email", whole("email"), F.concat(permute_text(F.substring(value, F.lit(1), at - 1), key), F.substring(value, at, F.length(value)))),
        ("address", whole("address"), _address(value, key)),
        ("date", whole("iso_date"), _date(value, "yyyy-MM-dd", key)),
        ("date", whole("day_first_date"), F.regexp_replace(
            _date(F.translate(value, "./", "--"), "dd-MM-yyyy", key), F.lit("-"), F.substring(value, 3, 1))),
        ("social", whole("social"), _refilled(value, permute_text(_digits(value), key))),
        ("card", whole("card") & _valid_card(value), _card(value, key)),
        ("phone", whole("phone"), _phone(value, key)),
    ]
    kept = F.struct(F.lit(None).cast("string").alias("kind"), value.alias("value"))
    choice = None
    for kind, fits, replacement in new:
        found = F.coalesce(F.when(replacement.isNotNull(), F.struct(F.lit(kind).alias("kind"), replacement.alias("value"))), kept)
        choice = F.when(fits, found) if choice is None else choice.when(fits, found)
    return choice.otherwise(kept)


def pseudonymize(documents: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal values in whole texts; adds ``kinds``, the kinds replaced in reading order.

    Values that fail their check (card checksum, calendar, address range) stay as
    they are.  A null text stays null, with no kinds.  An existing column named kinds is replaced.
    """
    text = F.col(text_col)
    marked = documents.drop("kinds").withColumn("_any", _any(grouped_cards(text))).withColumn(
        "_found", F.transform(F.regexp_extract_all(text, F.col("_any"), F.lit(0)), lambda m: pseudonym(m, key)))
    between = F.split(text, F.col("_any"), -1)
    woven = F.array_join(F.flatten(F.zip_with(between, F.col("_found.value"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return marked.withColumns({
        text_col: F.when(F.size("_found") > 0, woven).otherwise(text),
        "kinds": F.coalesce(F.filter(F.col("_found.kind"), lambda k: k.isNotNull()), F.array().cast("array<string>")),
    }).drop("_found", "_any")
