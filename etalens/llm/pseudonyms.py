"""Replace personal numbers, addresses and dates in texts by pseudonyms of the same format.

Each value that passes its format's check is run through a keyed Feistel network over exactly
the values of that format.  So a card number becomes another card number with a right check
digit, a date another date, and no two values get the same pseudonym.  Equal values get equal
pseudonyms in every document, which keeps records linked; without the key they can't be undone.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8

#: Dates run over one 400-year cycle of the calendar, 189 x 773 days from this one.
FIRST_DAY, DAY_FACTORS = "1800-01-01", (189, 773)

#: A run of digit groups that can hold card numbers, and the ways in which these are mostly written.
CARD_RUN = r"(?<![\d.])(?=\d(?:[ -]?\d){12})[\d -]*+"
USUAL_CARD = r"^(?:\d+|\d{4}([ -])\d{4}\1\d{4}\1\d{1,7}|\d{4}([ -])\d{6}\2\d{4,5})$"
CARD_DIGITS = (13, 19)
#: All groups of a card but the last have this many digits at least, so a table of small figures holds none.
CARD_GROUP = 4
CARD_GROUPS = rf"^\d{{{CARD_GROUP},}}(?:[ -]\d{{{CARD_GROUP},}})*(?:[ -]\d+)?$"
#: The most digits and single separators in a card.
CARD_CHARS = CARD_DIGITS[1] + CARD_DIGITS[1] // CARD_GROUP
#: Marks a cut in a run of digits and separators, where it cannot occur itself.
CUT = "|"
PHONE = r"\(\d{3}\) ?\d{3}-\d{4}(?!\d)|(?<![\d-])\d{3}-\d{3}-\d{4}(?![\d-])"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\d|\.\d)"
MAILBOX = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?=@[A-Za-z0-9-]+\.[A-Za-z])"
ISO_DATE = r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])"
SLASH_DATE = r"(?<![\d/])\d{2}/\d{2}/\d{4}(?![\d/])"


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, label: str) -> Column:
    """A keyed permutation of the pairs with left < left_size and right < right_size."""
    start = F.struct(
        left.cast("bigint").alias("l"), right.cast("bigint").alias("r"),
        left_size.cast("bigint").alias("m"), right_size.cast("bigint").alias("n"),
    )

    def turn(s: Column, k: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(label), k, s["m"], s["n"], s["r"])
        noise = F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("bigint")
        return F.struct(
            s["r"].alias("l"), ((s["l"] + noise % s["m"]) % s["m"]).alias("r"), s["n"].alias("m"), s["m"].alias("n")
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _power(base: int, exponent: Column) -> Column:
    return F.element_at(F.array(*[F.lit(base**k) for k in range(12 if base > 16 else 16)]), exponent + 1)


def _permuted(text: Column, base: int, key: str, label: str) -> Column:
    """Permute the strings of equal length over the digits of ``base`` (up to 22 of them)."""
    half = F.floor(F.length(text) / 2).cast("int")
    rest = F.length(text) - half

    def number(x: Column) -> Column:
        return F.when(F.length(x) > 0, F.conv(x, base, 10).cast("bigint")).otherwise(F.lit(0))

    pair = _feistel(
        number(F.substring(text, F.lit(1), half)), number(F.substring(text, half + 1, rest)),
        _power(base, half), _power(base, rest), key, label,
    )
    # ROUNDS is even, so both halves are back in their places
    return F.transform(
        F.array(pair),
        lambda p: F.lower(F.concat(
            F.when(half > 0, F.lpad(F.conv(p["l"].cast("string"), 10, base), half, "0")).otherwise(F.lit("")),
            F.lpad(F.conv(p["r"].cast("string"), 10, base), rest, "0"),
        )),
    )[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _in_format(digits: Column, text: Column) -> Column:
    """Put ``digits`` in the places of the digits of ``text``."""
    def char(k: Column) -> Column:
        now = F.substring(text, k, F.lit(1))
        before = F.length(_digits(F.substring(text, F.lit(1), k)))
        return F.when(now.between("0", "9"), F.substring(digits, before, F.lit(1))).otherwise(now)

    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(text)), char), "")


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that ends in 0 for a right card number."""
    def add(total: Column, k: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - k + 1, F.lit(1)).cast("int")
        return total + F.when(k % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def card_pseudonym(text: Column, key: str) -> Column:
    """Another number with a right check digit; a number whose own is wrong is no card and stays."""
    def renew(digits: Column) -> Column:
        return F.transform(
            F.array(_permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), 10, key, "card")),
            lambda body: F.concat(body, ((10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10).cast("string")),
        )[0]

    return F.transform(
        F.array(_digits(text)), lambda d: F.when(luhn_sum(d) % 10 == 0, _in_format(renew(d), text)).otherwise(text)
    )[0]


def _parts_from(run: Column, start: Column) -> Column:
    """Lengths of the parts of ``run`` from ``start`` that are written like a card and have a right check digit."""
    def digit(k: Column) -> Column:
        return F.substring(run, k, F.lit(1)).between("0", "9")

    def checked(digits: Column) -> Column:
        right = F.transform(F.array(digits), lambda d: F.length(d).between(*CARD_DIGITS) & (luhn_sum(d) % 10 == 0))
        return right[0]

    def is_card(n: Column) -> Column:
        part = F.substring(run, start, n)
        return digit(start + n - 1) & ~digit(start + n) & part.rlike(CARD_GROUPS) & checked(_digits(part))

    lengths = F.sequence(F.lit(CARD_DIGITS[0]), F.lit(CARD_CHARS))
    return F.when(digit(start + CARD_GROUP - 1), F.filter(lengths, is_card)).otherwise(F.slice(lengths, 1, 0))


def _card_parts(run: Column) -> Column:
    """Parts of ``run`` that begin and end with a digit group and have a right check digit.

    Usual ways to write a card come first, then what starts first, then what is longer.
    """
    def digit(k: Column) -> Column:
        return F.substring(run, k, F.lit(1)).between("0", "9")

    def part(start: Column, n: Column) -> Column:
        text = F.substring(run, start, n)
        return F.struct((~text.rlike(USUAL_CARD)).alias("unusual"), start.alias("start"), (-n).alias("size"), text.alias("text"))

    starts = F.filter(F.sequence(F.lit(1), F.length(run)), lambda k: digit(k) & ((k == 1) | ~digit(k - 1)))
    return F.sort_array(F.flatten(F.transform(starts, lambda k: F.transform(_parts_from(run, k), lambda n: part(k, n)))))


def _separate_runs(run: Column) -> Column:
    """``run`` cut wherever no part with a right check digit reaches across.

    A long table of figures so becomes many short runs.  Each digit group is looked at with as many
    groups after it as a card can have, so the work grows with the length of the run.
    """
    most = F.lit(CARD_DIGITS[1] // CARD_GROUP + 1)

    def last_group(groups: Column, k: Column) -> Column:
        """The number of the last group that a card from group ``k`` can reach, ``k`` itself if there is none."""
        ahead = F.array(F.substring(F.array_join(F.slice(groups, k, most), ""), 1, CARD_CHARS + 1))
        longest = F.transform(ahead, lambda text: F.substring(text, F.lit(1), F.array_max(_parts_from(text, F.lit(1)))))[0]
        return k + F.coalesce(F.regexp_count(longest, F.lit(r"\d+")), F.lit(1)) - 1

    def cut(groups: Column, reach: Column) -> Column:
        def crossed(k: Column) -> Column:
            first = F.greatest(k - most + 1, F.lit(1))
            return F.array_max(F.slice(reach, first, k - first + 1)) > k

        marked = F.transform(groups, lambda text, k: F.concat(text, F.when(crossed(k + 1), F.lit("")).otherwise(F.lit(CUT))))
        return F.split(F.array_join(marked, ""), rf"\{CUT}")

    groups = F.regexp_extract_all(run, F.lit(r"\d++\D*+"), F.lit(0))
    with_reach = F.transform(F.array(groups), lambda g: F.struct(
        g.alias("groups"), F.transform(F.sequence(F.lit(1), F.size(g)), lambda k: last_group(g, k)).alias("reach")))
    return F.transform(with_reach, lambda s: cut(s["groups"], s["reach"]))[0]


def cards_pseudonym(run: Column, key: str) -> Column:
    """``run`` with its card numbers replaced, also where other numbers stand beside them."""
    short = F.transform(_separate_runs(run), lambda part: F.when(F.length(part) < CARD_DIGITS[0], part).otherwise(_renew_cards(part, key)))
    return F.array_join(short, "")


def _renew_cards(run: Column, key: str) -> Column:
    """``run`` with the card numbers that do not overlap a better one replaced."""
    def add(chosen: Column, part: Column) -> Column:
        def overlaps(x: Column) -> Column:
            return (part["start"] < x["start"] - x["size"]) & (x["start"] < part["start"] - part["size"])

        return F.when(F.exists(chosen, overlaps), chosen).otherwise(F.concat(chosen, F.array(part)))

    def put(done: Column, part: Column) -> Column:
        gap = F.substring(run, done["next"], part["start"] - done["next"])
        return F.struct(
            (part["start"] - part["size"]).alias("next"), F.concat(done["text"], gap, card_pseudonym(part["text"], key)).alias("text")
        )

    def renew(parts: Column) -> Column:
        chosen = F.aggregate(parts, F.slice(parts, 1, 0), add)
        in_order = F.array_sort(chosen, lambda a, b: a["start"] - b["start"])
        start = F.struct(F.lit(1).alias("next"), F.lit("").alias("text"))
        return F.aggregate(in_order, start, put, lambda x: F.concat(x["text"], F.substring(run, x["next"], F.length(run))))

    return F.transform(F.array(_card_parts(run)), lambda parts: F.when(F.size(parts) > 0, renew(parts)).otherwise(run))[0]


def phone_pseudonym(text: Column, key: str) -> Column:
    return F.transform(F.array(_permuted(_digits(text), 10, key, "phone")), lambda d: _in_format(d, text))[0]


def address_pseudonym(text: Column, key: str) -> Column:
    """Another IPv4 address."""
    octets = F.transform(F.split(text, r"\."), lambda x: x.cast("bigint"))
    pair = _feistel(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], F.lit(65536), F.lit(65536), key, "address")
    return F.transform(
        F.array(pair),
        lambda p: F.concat_ws(".", *[x.cast("string") for h in (p["l"], p["r"]) for x in (F.floor(h / 256), h % 256)]),
    )[0]


def mailbox_pseudonym(text: Column, key: str) -> Column:
    """Another mailbox name with the same marks between its parts."""
    parts = F.regexp_extract_all(text, F.lit(r"[A-Za-z0-9]{1,20}|[^A-Za-z0-9]"), F.lit(0))
    return F.array_join(
        F.transform(parts, lambda x: F.when(x.rlike("[A-Za-z0-9]"), _permuted(x, 36, key, "mailbox")).otherwise(x)), ""
    )


def date_pseudonym(pattern: str) -> Callable[[Column, str], Column]:
    """Another date of the same pattern; what is no date of the cycle stays."""
    def renew(text: Column, key: str) -> Column:
        day = F.datediff(F.try_to_timestamp(text, F.lit(pattern)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        size, rest = map(F.lit, DAY_FACTORS)
        pair = F.transform(
            F.array(day),
            lambda d: F.when(
                d.between(0, DAY_FACTORS[0] * DAY_FACTORS[1] - 1),
                _feistel(F.floor(d / rest), d % rest, size, rest, key, "date"),
            ),
        )
        moved = F.transform(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * rest + p["r"]).cast("int")))
        return F.coalesce(F.date_format(moved[0], pattern), text)

    return renew


#: Formats in the order in which they are replaced; their matches can't overlap.
FORMATS: tuple[tuple[str, Callable[[Column, str], Column]], ...] = (
    (MAILBOX, mailbox_pseudonym),
    (ADDRESS, address_pseudonym),
    (PHONE, phone_pseudonym),
    (ISO_DATE, date_pseudonym("yyyy-MM-dd")),
    (SLASH_DATE, date_pseudonym("dd/MM/yyyy")),
    (CARD_RUN, cards_pseudonym),
)


def replace_matches(text: Column, pattern: str, change: Callable[[Column, str], Column], key: str) -> Column:
    """``text`` with each match of ``pattern`` changed; texts without a match are only scanned."""
    changed = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: change(x, key))
    pieces = F.zip_with(F.split(text, pattern, -1), changed, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return F.when(text.rlike(pattern), F.array_join(pieces, "")).otherwise(text)


def pseudonymize(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``column`` replaced; a null or empty text stays as it is."""
    out = docs
    for pattern, change in FORMATS:
        out = out.withColumn(column, replace_matches(F.col(column), pattern, change, key))
    return out


def pseudonym_key(spark: SparkSession) -> str:
    """The session's secret ``spark.etalens.pseudonym.key``, or a new one that ends with the call.

    Set the key to keep pseudonyms equal from run to run.
    """
    return spark.conf.get("spark.etalens.pseudonym.key", None) or secrets.token_hex(32)
