"""Format-preserving pseudonyms for personal data in texts.

Each private value is replaced by another of the same format: a card number
becomes another valid card number, a date another date, an address in a mail
domain another one there. The replacement is a permutation chosen by a secret
key, so equal values stay equal in all documents and different ones stay
different, but nobody without the key can go back.

The permutation is a Feistel network over mixed digits. A value is a list of
digits with a radix each (10 for a figure, 26 for a Latin letter, 256 for a part of
an IP address). Each round shifts every second digit by a keyed hash of the others,
modulo its radix, and the next round shifts those. Each round can be undone, so
no two values meet.

Numbers and dates only count as private if they are valid: card numbers by
their check digit, which is computed anew, dates by the calendar. Other numbers
often stand beside a card number, such as its expiry date or security code. So
card numbers in their usual groups are found and checked first, and each text is
searched for those that are valid in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# What may be private; the first pattern that fits at a place decides.
PATTERNS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "secret": r"\b(?:(?i:password|passwd|secret|token|api_?key)\s?[=:]\s?\x22?[^\s\x22]{6,}"
              r"|AKIA[0-9A-Z]{16}\b)",
    "phone": r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\) ?|\d{3}[.-])\d{3}[ .-]?\d{4}(?!\d)",
    "date": r"(?<![\d.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\d-])",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "address": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
}
_OTHERS = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A card number in any groups; it ends before a blank or dash that one of %s follows.
_ANY_CARD = r"(?<!\d)\d(?:(?:[ -](?!%s))?\d){12,18}(?!\d)"
PATTERNS["card"] = _ANY_CARD % _OTHERS
# Up to 20 figures from the start of each number: one more than the longest card number.
_CARD_START = r"(?<!\d)(?=(\d(?:[ -]?\d){12,19}))"
_CARD_GROUPS = (r"\d{13,19}", r"\d{4}(?:[ -]\d{4}){3}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}",
                r"\d{4}[ -]\d{6}[ -]\d{4,5}")
# Runs of letters and figures, each permuted within itself: figures, Latin, Greek, Cyrillic,
# Chinese characters, Korean syllables.
ALPHABETS = ("09", "AZ", "az", "ÀÖ", "ØÞ", "ßö", "øÿ", "ΑΡ", "ΣΩ", "αω", "АЯ", "ая", "一鿿", "가힣")
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")
_FIRST_DAY, _YEARS, _DAYS = "1900-01-01", 200, 365


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute(digits: Column, key: str) -> Column:
    """Permutes an array of structs (``base``, ``radix``, ``digit``) under the key."""
    def one_round(state: Column, number: Column) -> Column:
        def mine(i: Column) -> Column:
            return i % 2 == number % 2

        others = F.transform(state, lambda d, i: F.when(mine(i), F.lit("")).otherwise(
            d["digit"].cast("string")))
        seed = F.sha2(F.concat_ws(",", F.lit(key), number.cast("string"), others), 256)
        return _let(seed, lambda s: F.transform(state, lambda d, i: F.struct(
            d["base"].alias("base"), d["radix"].alias("radix"),
            F.when(mine(i), F.pmod(d["digit"] + F.pmod(F.xxhash64(s, i), d["radix"]), d["radix"]))
            .otherwise(d["digit"]).alias("digit"))))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), digits, one_round)


def _digit(base: Column, radix: Column, digit: Column) -> Column:
    return F.struct(base.cast("long").alias("base"), radix.cast("long").alias("radix"),
                    digit.cast("long").alias("digit"))


def _character(code: Column) -> Column:
    """The character of a code point below 65,536."""
    return F.decode(F.unhex(F.lpad(F.hex(code), 4, "0")), "UTF-16BE")


def permute_text(value: Column, key: str) -> Column:
    """Another text of the same length, each character from the same alphabet as before.

    Characters outside ``ALPHABETS``, such as punctuation, stay as they are.
    """
    def place(char: Column) -> Column:
        code, digit = F.ascii(char), F.lit(None)
        for first, last in ALPHABETS:
            low, size = ord(first), ord(last) - ord(first) + 1
            digit = F.when(code.between(low, ord(last)),
                           _digit(F.lit(low), F.lit(size), code - low)).otherwise(digit)
        return F.coalesce(digit, _digit(F.lit(0), F.lit(1), F.lit(0)))

    def moved(chars: Column) -> Column:
        return F.transform(permute(F.transform(chars, place), key), lambda d, i: F.when(
            d["radix"] > 1, _character(d["base"] + d["digit"])).otherwise(F.get(chars, i)))

    return F.array_join(_let(F.split(value, ""), moved), "")


def _weighted_sum(figures: Column) -> Column:
    """The sum that makes a card number valid if it ends in 0."""
    def weigh(figure: Column, i: Column) -> Column:
        twice = 2 * figure.cast("int")
        return F.when(i % 2 == 0, figure.cast("int")).otherwise(
            F.when(twice > 9, twice - 9).otherwise(twice))

    return F.aggregate(F.transform(F.split(F.reverse(figures), ""), weigh), F.lit(0),
                       lambda total, n: total + n)


def _valid_card(value: Column) -> Column:
    return _weighted_sum(F.regexp_replace(value, "[ -]", "")) % 10 == 0


def _search_pattern(text: Column) -> Column:
    """The pattern of all private values, with the valid card numbers of ``text`` spelt out."""
    def grouped(start: Column) -> Column:
        return F.array(*[F.regexp_extract(start, rf"^(?:{groups})(?!\d)", 0)
                         for groups in _CARD_GROUPS])

    starts = F.regexp_extract_all(text, F.lit(_CARD_START), F.lit(1))
    cards = F.filter(F.array_distinct(F.flatten(F.transform(starts, grouped))),
                     lambda c: F.when(c != "", _valid_card(c)).otherwise(False))

    def with_cards(spelt: Column) -> Column:
        card = F.concat(F.lit("(?:"), spelt, F.lit(r")(?!\d)"))
        before, after = (_ANY_CARD % f"{_OTHERS}|%s").split("%s")
        return F.when(spelt != "", F.concat(F.lit(rf"{_OTHERS}|(?<!\d)"), card,
                                            F.lit(f"|{before}"), card, F.lit(after)))

    return F.coalesce(_let(F.array_join(cards, "|"), with_cards),
                      F.lit(f"{_OTHERS}|{PATTERNS['card']}"))


def _card(value: Column, key: str) -> Column:
    body = permute_text(F.substring(value, F.lit(1), F.char_length(value) - 1), key)

    def check(b: Column) -> Column:
        return F.pmod(-_weighted_sum(F.concat(F.regexp_replace(b, "[ -]", ""), F.lit("0"))),
                      F.lit(10))

    return F.when(_valid_card(value),
                  _let(body, lambda b: F.concat(b, check(b).cast("string"))))


def _date(value: Column, key: str) -> Column:
    def other(form: str) -> Column:
        day = F.datediff(F.try_to_date(value, form), F.lit(_FIRST_DAY).cast("date"))
        digits = F.array(_digit(F.lit(0), F.lit(_YEARS), F.floor(day / _DAYS)),
                         _digit(F.lit(0), F.lit(_DAYS), day % _DAYS))
        moved = _let(permute(digits, key), lambda d: F.date_format(F.date_add(
            F.lit(_FIRST_DAY).cast("date"),
            (F.get(d, 0)["digit"] * _DAYS + F.get(d, 1)["digit"]).cast("int")), form))
        return F.when(day.between(0, _YEARS * _DAYS - 1), moved)

    iso, dotted, slashed = DATE_FORMATS
    return (F.when(value.contains("."), other(dotted)).when(value.contains("/"), other(slashed))
            .otherwise(other(iso)))


def _address(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: p.cast("int"))
    digits = F.transform(parts, lambda p: _digit(F.lit(0), F.lit(256), p))
    return F.when(F.forall(parts, lambda p: p < 256), F.array_join(
        F.transform(permute(digits, key), lambda d: d["digit"].cast("string")), "."))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of a value that one of the patterns found; null if it isn't valid."""
    fits = {kind: value.rlike(f"^(?:{pattern})$") for kind, pattern in PATTERNS.items()}
    name = r"^(?:AKIA|\w+\s?[=:]\s?\x22?)"
    user, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    return (F.when(fits["email"], F.concat(permute_text(user, key), F.lit("@"), domain))
            .when(fits["secret"], F.concat(F.regexp_extract(value, name, 0),
                                           permute_text(F.regexp_replace(value, name, ""), key)))
            .when(fits["phone"] | fits["social"], permute_text(value, key))
            .when(fits["date"], _date(value, key))
            .when(fits["address"], _address(value, key))
            .otherwise(_card(value, key)))


def with_pseudonyms(df: DataFrame, key: str, text_col: str = "text",
                    count_col: str = "n_pseudonyms") -> DataFrame:
    """``df`` with private values in the text replaced, and how many were.

    A null text stays null with 0. Rows and other columns stay (an earlier
    ``count_col`` is replaced). Texts of any length are searched whole, and an empty
    table stays empty. Dates outside 1900 to 2099 aren't private. The
    key is part of the query's plan: keep plans and logs as secret as the key.
    """
    text, pattern = F.col(f"`{text_col}`"), F.col("__pattern")
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    changed = F.transform("__found", lambda v: pseudonym(v, key))
    rest = F.split(text, pattern)
    parts = F.transform(rest, lambda part, i: F.concat(part, F.coalesce(
        F.get("__changed", i), F.get("__found", i), F.lit(""))))
    return (df.withColumn("__pattern", _search_pattern(text))
            .withColumn("__found", found).withColumn("__changed", changed)
            .withColumns({text_col: F.when(F.size("__found") > 0, F.array_join(parts, ""))
                          .otherwise(text),
                          count_col: F.coalesce(F.size(F.filter(
                              "__changed", lambda c: c.isNotNull())), F.lit(0)).cast("long")})
            .drop("__pattern", "__found", "__changed"))
