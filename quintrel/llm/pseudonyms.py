"""Format-preserving pseudonyms for personal data, with SQL functions only.

A candidate that passes its format's validation is read as a list of numerals, each with its own radix, sent through
a keyed Feistel network, and written back in the same layout. The network is a permutation: a card number becomes
another valid card number and a date another date, different values never merge, and equal values stay equal across
documents however they are punctuated. No table of values is kept and nothing is shuffled.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from string import ascii_lowercase, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quintrel.functions.binding import let
from quintrel.llm.documents import unpack_row, pack_row

# In a mail address, a character changes only within its own alphabet.
ALPHABETS = (
    digits,
    ascii_lowercase,
    "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
# The days of the years 1900 to 2099 are 17 times 4297.
FIRST_DAY = "1900-01-01"
DAY_RADICES = (17, 4297)
MONTHS = "January February March April May June July August September October November December".split()
SHORT_MONTHS = [month[:3] for month in MONTHS]
NATIONAL_DIGITS = 10
IPV6_GROUPS = 8

# A number must not be part of a word, of a decimal fraction or of a longer dotted or dashed number.
_NUMBER_START = r"(?=[\d+(A-Za-f])(?<![\p{L}\p{N}_])(?<!\d[./-])"
_NUMBER_END = r"(?:(?=T\d\d:)|(?![\p{L}\p{N}_]|[./-]\d))"
_ADDRESS_CHARS = r"[\p{L}\p{N}._%+-]"


@dataclass(frozen=True)
class FeistelCipher:
    """A keyed permutation of mixed-radix numerals. With `inverse`, it undoes the one of the same key.

    The key becomes part of the query plan, so treat plans and event logs of the job as secret too.
    """

    key: str
    inverse: bool = False
    steps: int = 10

    def __call__(self, tweak: str, numerals: Column, radices: Column) -> Column:
        """The even and the odd positions take turns in being shifted by a keyed SHA-256 of the other half."""

        def step(radices: Column, state: Column, number: Column) -> Column:
            resting = F.filter(state, lambda _, place: place % 2 != number % 2).cast(
                "array<string>"
            )
            digest = F.sha2(
                F.concat_ws(
                    "|", F.lit(self.key), F.lit(tweak), F.size(state), number, resting
                ),
                256,
            )

            def shift(seed: Column, numeral: Column, place: Column) -> Column:
                amount = F.when(
                    place % 2 == number % 2,
                    F.pmod(F.xxhash64(seed, place), radices[place]),
                ).otherwise(0)
                return F.pmod(
                    numeral - amount if self.inverse else numeral + amount,
                    radices[place],
                ).cast("int")

            return let(
                digest,
                lambda seed: F.transform(
                    state, lambda numeral, place: shift(seed, numeral, place)
                ),
            )

        order = F.lit(sorted(range(self.steps), reverse=self.inverse))
        start = numerals.cast("array<int>")
        return let(
            radices,
            lambda known: F.aggregate(
                order, start, lambda state, number: step(known, state, number)
            ),
        )


@dataclass(frozen=True)
class PiiFormat:
    """`replace` gives the pseudonym of a match of `pattern`, or null if the match is not valid."""

    kind: str
    pattern: str
    replace: Callable[[Column, FeistelCipher], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")


def _replace_digits(layout: Column, numerals: Column) -> Column:
    """`layout` with its digits replaced by `numerals`."""
    return F.concat_ws(
        "",
        F.zip_with(
            F.split(layout, r"\d"), numerals, lambda gap, new: F.concat_ws("", gap, new)
        ),
    )


def _permute_digits(cipher: FeistelCipher, tweak: str, numerals: Column) -> Column:
    return let(
        numerals,
        lambda known: cipher(tweak, known, F.array_repeat(F.lit(10), F.size(known))),
    )


def _append_luhn_digit(payload: Column) -> Column:
    """Append the Luhn digit: every second digit from the right is doubled, and the digit sum must end in 0."""

    def append(known: Column) -> Column:
        terms = F.transform(
            F.reverse(known), lambda digit, place: digit * (2 - place % 2)
        )
        total = F.aggregate(
            terms,
            F.lit(0),
            lambda total, term: total + term - F.when(term > 9, 9).otherwise(0),
        )
        return F.array_append(known, F.pmod(-total, F.lit(10)))

    return let(payload, append)


def _pseudonymise_card(value: Column, cipher: FeistelCipher) -> Column:
    payload = _extract_digits(F.left(value, F.length(value) - 1))
    pseudonym = _replace_digits(
        value, _append_luhn_digit(_permute_digits(cipher, "card", payload))
    )
    return F.when(_append_luhn_digit(payload) == _extract_digits(value), pseudonym)


def _pseudonymise_iban(value: Column, cipher: FeistelCipher) -> Column:
    """An IBAN keeps its letters. Its digits change, and the two after the country are set to check out again."""

    def with_check_digits(unchecked: Column) -> Column:
        rotated = F.concat(F.substr(unchecked, F.lit(5)), F.left(unchecked, F.lit(2)))
        numbers = F.transform(
            F.regexp_extract_all(rotated, F.lit(r"\w"), 0),
            lambda char: F.conv(char, 36, 10),
        )
        rest = F.aggregate(
            numbers,
            F.lit(0),
            lambda rest, number: F.concat_ws("", rest, number).cast("int") % 97,
        )
        return F.overlay(unchecked, F.format_string("%02d", 98 - rest * 100 % 97), 3)

    account = F.substr(value, F.lit(5))
    changed = F.concat(
        F.left(value, F.lit(4)),
        _replace_digits(
            account, _permute_digits(cipher, "iban", _extract_digits(account))
        ),
    )
    return F.when(with_check_digits(value) == value, let(changed, with_check_digits))


def _pseudonymise_phone(value: Column, cipher: FeistelCipher) -> Column:
    """The last ten digits change, so a number stays linked whether or not its country code is written."""

    def replace(number: Column) -> Column:
        kept = F.greatest(F.size(number) - NATIONAL_DIGITS, F.lit(0))
        national = _permute_digits(
            cipher, "phone", F.slice(number, kept + 1, NATIONAL_DIGITS)
        )
        return F.when(
            F.size(number).between(8, 15),
            _replace_digits(value, F.concat(F.slice(number, 1, kept), national)),
        )

    return let(_extract_digits(value), replace)


def _pseudonymise_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Areas run from 001 to 899 without 666, groups from 01 and serials from 0001."""
    area, group, serial = (F.split(value, "-")[place].cast("int") for place in range(3))
    numerals = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def write(new: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            new[0] + 1 + (new[0] >= 665).cast("int"),
            new[1] + 1,
            new[2] + 1,
        )

    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, let(cipher("ssn", numerals, F.lit([898, 99, 9999])), write))


def _pseudonymise_ipv4(value: Column, cipher: FeistelCipher) -> Column:
    octets = F.split(value, r"\.").cast("array<int>")
    pseudonym = F.concat_ws(
        ".", cipher("ip", octets, F.lit([256] * 4)).cast("array<string>")
    )
    return F.when(F.array_max(octets) <= 255, pseudonym)


def _pseudonymise_ipv6(value: Column, cipher: FeistelCipher) -> Column:
    """All groups are written out, so an address stays linked however its zeros were abbreviated."""

    def replace(sides: Column) -> Column:
        omitted = IPV6_GROUPS - F.size(F.flatten(sides))
        groups = F.concat(
            sides[0],
            F.array_repeat(F.lit("0"), omitted),
            F.coalesce(F.get(sides, 1), F.array()),
        )
        permuted = cipher(
            "ipv6",
            F.transform(groups, lambda old: F.conv(old, 16, 10)),
            F.lit([2**16] * IPV6_GROUPS),
        )
        valid = F.when(F.size(sides) == 1, omitted == 0).otherwise(omitted > 0)
        return F.when(
            valid,
            F.concat_ws(
                ":", F.transform(permuted, lambda new: F.format_string("%04x", new))
            ),
        )

    return let(
        F.transform(F.split(value, "::"), lambda side: F.split(side, ":")), replace
    )


def _pseudonymise_date(
    value: Column, cipher: FeistelCipher, layouts: tuple[str, ...]
) -> Column:
    """The first layout under which the match is a calendar day decides how it is read and written."""
    first = F.lit(FIRST_DAY).cast("date")
    span = DAY_RADICES[1]

    def replace(layout: str, days: Column) -> Column:
        permuted = cipher(
            "date", F.array(F.floor(days / span), days % span), F.lit(list(DAY_RADICES))
        )
        pseudonym = let(
            permuted,
            lambda new: F.date_format(
                F.date_add(first, new[0] * span + new[1]), layout
            ),
        )
        return F.when(days.isNotNull(), pseudonym)

    def read(layout: str) -> Column:
        order = [field[0] for field in re.findall(r"\w+", layout)]
        year, month, day = (
            F.split(value, r"\W+")[order.index(field)] for field in "yMd"
        )
        if "MMM" in layout:
            month = F.array_position(F.lit(SHORT_MONTHS), F.substring(month, 1, 3))
        return F.datediff(F.concat_ws("-", year, month, day).try_cast("date"), first)

    return F.coalesce(
        *[let(read(layout), partial(replace, layout)) for layout in layouts]
    )


def _pseudonymise_email(value: Column, cipher: FeistelCipher) -> Column:
    """Everything before the top-level domain changes. Case does not tell addresses apart, so it is lowered."""
    alphabets = F.lit(list(ALPHABETS))
    address = F.lower(value)

    def describe(char: Column) -> Column:
        own = F.coalesce(
            F.get(F.filter(alphabets, lambda alphabet: alphabet.contains(char)), 0),
            char,
        )
        return let(
            own,
            lambda known: F.struct(
                known.alias("alphabet"), (F.position(char, known) - 1).alias("numeral")
            ),
        )

    def replace(chars: Column) -> Column:
        permuted = cipher(
            "email",
            chars["numeral"],
            F.transform(chars["alphabet"], lambda own: F.length(own)),
        )
        return F.concat_ws(
            "",
            F.zip_with(
                chars["alphabet"],
                permuted,
                lambda own, new: F.substring(own, new + 1, 1),
            ),
        )

    name = F.split(F.regexp_replace(address, r"(?<=\.)[^.]++$", ""), "")
    return F.concat(
        let(F.transform(name, describe), replace), F.substring_index(address, ".", -1)
    )


_YEAR_PATTERN = r"(?:19|20)\d\d"
_MONTH, _SHORT_MONTH = (f"(?:{'|'.join(names)})" for names in (MONTHS, SHORT_MONTHS))
_IPV6_GROUP_PATTERN = r"\p{XDigit}{1,4}"
# An abbreviated address must lie in a range that is in use, which tells it from scoped names such as 'face::add'.
_IPV6_PATTERN = (
    rf"(?<!\p{{XDigit}}{{2}}:)(?:\p{{XDigit}}{{4}}(?::{_IPV6_GROUP_PATTERN}){{7}}"
    rf"|(?=[23]|(?i:f[cd]|fe80))\p{{XDigit}}{{4}}(?::{_IPV6_GROUP_PATTERN}){{0,5}}:(?::{_IPV6_GROUP_PATTERN}){{1,6}})(?!:\w)"
)
EMAIL_FORMAT = PiiFormat(
    "email",
    rf"{_ADDRESS_CHARS}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,32}}\p{{L}}{{2,}}+",
    _pseudonymise_email,
)
NUMERIC_FORMATS = (
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymise_card,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: \d{1,3})?)",
        _pseudonymise_iban,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    PiiFormat("ip", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymise_ipv4),
    PiiFormat("ip", _IPV6_PATTERN, _pseudonymise_ipv6),
    PiiFormat(
        "phone",
        r"(?:\+\d{1,3}[ .-]?|1-)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ -]?\d){7,14}",
        _pseudonymise_phone,
    ),
    PiiFormat(
        "date",
        rf"{_YEAR_PATTERN}-\d\d-\d\d",
        partial(_pseudonymise_date, layouts=("yyyy-MM-dd",)),
    ),
    PiiFormat(
        "date",
        rf"{_YEAR_PATTERN}/\d\d/\d\d",
        partial(_pseudonymise_date, layouts=("yyyy/MM/dd",)),
    ),
    PiiFormat(
        "date",
        rf"\d\d\.\d\d\.{_YEAR_PATTERN}",
        partial(_pseudonymise_date, layouts=("dd.MM.yyyy",)),
    ),
    PiiFormat(
        "date",
        rf"\d\d/\d\d/{_YEAR_PATTERN}",
        partial(_pseudonymise_date, layouts=("MM/dd/yyyy", "dd/MM/yyyy")),
    ),
    PiiFormat(
        "date",
        rf"\d\d-\d\d-{_YEAR_PATTERN}",
        partial(_pseudonymise_date, layouts=("dd-MM-yyyy", "MM-dd-yyyy")),
    ),
    PiiFormat(
        "date",
        rf"\d\d?/\d\d?/{_YEAR_PATTERN}",
        partial(_pseudonymise_date, layouts=("M/d/yyyy", "d/M/yyyy")),
    ),
    PiiFormat(
        "date",
        rf"\d\d? {_MONTH} {_YEAR_PATTERN}",
        partial(_pseudonymise_date, layouts=("d MMMM yyyy",)),
    ),
    PiiFormat(
        "date",
        rf"\d\d? {_SHORT_MONTH} {_YEAR_PATTERN}",
        partial(_pseudonymise_date, layouts=("d MMM yyyy",)),
    ),
    PiiFormat(
        "date",
        rf"{_MONTH} \d\d?, {_YEAR_PATTERN}",
        partial(_pseudonymise_date, layouts=("MMMM d, yyyy",)),
    ),
    PiiFormat(
        "date",
        rf"{_SHORT_MONTH} \d\d?, {_YEAR_PATTERN}",
        partial(_pseudonymise_date, layouts=("MMM d, yyyy",)),
    ),
)
PII_FORMATS = (EMAIL_FORMAT, *NUMERIC_FORMATS)
PII_KINDS = tuple(dict.fromkeys(known.kind for known in PII_FORMATS))
CANDIDATE_PATTERN = (
    rf"(?<!{_ADDRESS_CHARS}){EMAIL_FORMAT.pattern}"
    rf"|{_NUMBER_START}(?:{'|'.join(number.pattern for number in NUMERIC_FORMATS)}){_NUMBER_END}"
)


def pseudonymise_text(text: Column, cipher: FeistelCipher) -> Column:
    """`(text, replaced)`: the text with its pseudonyms, and their `(kind, pseudonym)` in order of appearance."""

    def finding(kind: Column, pseudonym: Column) -> Column:
        return F.struct(kind.alias("kind"), pseudonym.alias("pseudonym"))

    def examine(match: Column) -> Column:
        def choose(later: Column, known: PiiFormat) -> Column:
            own = finding(F.lit(known.kind), known.replace(match, cipher))
            return F.when(match.rlike(rf"^(?:{known.pattern})\z"), own).otherwise(later)

        return F.struct(
            match.alias("match"),
            reduce(choose, reversed(PII_FORMATS), F.lit(None)).alias("finding"),
        )

    def rewrite(found: Column) -> Column:
        def join(gap: Column, one: Column) -> Column:
            return F.concat_ws(
                "", gap, F.coalesce(one["finding"]["pseudonym"], one["match"])
            )

        rewritten = F.concat_ws(
            "", F.zip_with(F.split(text, CANDIDATE_PATTERN), found, join)
        )
        replaced = F.filter(found["finding"], lambda one: one["pseudonym"].isNotNull())
        return F.struct(
            F.when(F.size(found) > 0, rewritten).otherwise(text).alias("text"),
            replaced.alias("replaced"),
        )

    matches = F.when(
        text.rlike(r"[\d@]"), F.regexp_extract_all(text, F.lit(CANDIDATE_PATTERN), 0)
    ).otherwise(F.array())
    return let(F.transform(matches, examine), rewrite)


def pseudonymise(docs: DataFrame, cipher: FeistelCipher) -> DataFrame:
    """`docs` with personal data in `text` replaced, and a column `replaced` that lists the `(kind, pseudonym)`.

    Covered are mail addresses, card numbers and IBANs with the right check digits, social security numbers, IPv4 and
    IPv6 addresses, phone numbers, and dates from 1900 to 2099, numeric or with English month names. A candidate that
    fails validation stays, as does all other text. The inverse cipher restores the values, though not always their
    case, leading zeros or abbreviations. The exception is a date that was only valid with day and month exchanged,
    since its pseudonym may read both ways.

    Every row is returned. A null text stays null and has nothing replaced, and a text of any length is read whole.
    Other columns pass through, except that `replaced` is overwritten.
    """
    done = docs.select(
        pack_row(), F.inline(F.array(pseudonymise_text(F.col("text"), cipher)))
    )
    return done.select(unpack_row(docs, text=F.col("text"), replaced=F.col("replaced")))
