"""Template extraction: replacing the numbers, names and units in a text with typed slots.

A slot is a single token even if it spans several words, so `Tom has $12` and `Mary Jane has
twenty-five euros` have the same template.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

# English number words, and common units of money, length, mass, volume, time and ratio.
SMALL_NUMBERS = tuple(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen""".split()
)
ROUND_NUMBERS = tuple(
    "twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion".split()
)
CURRENCY_SIGNS = ("$", "€", "£", "¥")
UNITS = CURRENCY_SIGNS + tuple("""dollar dollars euro euros cent cents
    mm cm m km meter meters metre metres kilometer kilometers inch inches foot feet ft yard yards
    mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    % percent degree degrees""".split())

NUMBER, NAME, UNIT = 1, 2, 3

_LETTER = r"[\p{L}\p{M}]"
_DIGITS = r"\d++(?:[.,:/]\d++)*+"
_MAX_NAME_WORDS = 3


@dataclass(frozen=True)
class Lexicon:
    """The lowercase vocabulary used to recognize slots.

    A number word is merged with the preceding number if either is in `round_numbers`.
    """

    small_numbers: Sequence[str] = SMALL_NUMBERS
    round_numbers: Sequence[str] = ROUND_NUMBERS
    units: Sequence[str] = UNITS

    @property
    def numbers(self) -> tuple[str, ...]:
        """All number words."""
        return (*self.small_numbers, *self.round_numbers)

    def tidy(self, text: Column) -> Column:
        """Normalize whitespace and hyphens to single spaces; move currency signs after amounts."""
        # Uppercasing turns ß into SS, so normalize it for case-insensitive matching.
        normalized = replace(text, lit("ß"), lit("ss"))
        spaced = regexp_replace(normalized, r"[\s-](?:[\s-]++|(?<! ))", " ")
        has_currency = reduce(or_, map(text.contains, CURRENCY_SIGNS))
        price_pattern = f"([{''.join(CURRENCY_SIGNS)}])({self._number()})"
        return when(
            has_currency, regexp_replace(spaced, price_pattern, " $2$1")
        ).otherwise(spaced)

    def tokens(self, normalized_text: Column, whole_names: bool = True) -> Column:
        """Tokenize normalized text into numbers, words and symbols. Names stay whole by default."""
        patterns = [
            self._number(),
            *[self._long_name()] * whole_names,
            f"{_LETTER}++",
            r"[\p{Sc}%]",
        ]
        return regexp_extract_all(
            normalized_text, lit(f"(?! )(?:{'|'.join(patterns)})"), 0
        )

    def templates(self, df: DataFrame) -> DataFrame:
        """Replace `tokens` with lowercase `values` and their `codes` (slot type or word hash)."""

        def encode_token(token: Column, value: Column) -> Column:
            in_lexicon = substring_index(value, " ", 1).isin(*self.numbers, *self.units)
            starts_with_digit = (value < chr(ord("9") + 1)) & (value >= "0")
            return (
                when(starts_with_digit, NUMBER)
                .when(in_lexicon, when(value.isin(*self.units), UNIT).otherwise(NUMBER))
                .when((token != value) & token.rlike(r"^\p{Lu}.*\p{Ll}"), NAME)
                .otherwise(literal_code(value))
            )

        return (
            df.withColumn("values", transform("tokens", lambda token: lower(token)))
            .withColumn("codes", zip_with("tokens", "values", encode_token))
            .drop("tokens")
        )

    def _number(self) -> str:
        word = _word_list_pattern(self.numbers)
        round_word = _word_list_pattern(self.round_numbers)
        return f"(?:{_DIGITS}|{word})(?: {round_word}|(?= {word})(?<={round_word}) {word})*+"

    def _long_name(self) -> str:
        """Build a regex for a multi-word name: a short run of capitalized words.

        Longer runs are treated as headlines and tokenized word by word.
        """
        number_or_unit = _word_list_pattern([*self.numbers, *self.units])
        word = rf"(?=\p{{Lu}}++\p{{Ll}})(?!{number_or_unit}){_LETTER}++"
        two_capitalized_words = rf"(?=\p{{Lu}}{_LETTER}++ \p{{Lu}})"
        run_start = (
            rf"(?:(?<!\p{{Lu}}\p{{Ll}}{{1,40}} )|(?<=(?<!{_LETTER}){number_or_unit} ))"
        )
        remaining_words = f"(?: {word}){{1,{_MAX_NAME_WORDS - 1}}}+(?! {word})"
        return two_capitalized_words + run_start + word + remaining_words


def literal_code(value: Column) -> Column:
    """Hash a literal token to a negative code, so it cannot collide with a slot type."""
    return xxhash64(value).bitwiseOR(lit(-(2**63)))


def _word_list_pattern(words: Sequence[str]) -> str:
    """Build a case-insensitive regex that matches any of `words` as a whole word.

    A lookahead on the first letters rejects most other words before the alternation is tried.
    """
    if not words:
        return "(?!)"
    letters_by_position = (
        sorted(set(letters)) for letters in zip(*words, strict=False)
    )
    prefix_pattern = "".join(
        f"[{re.escape(''.join(letters))}]" for letters in letters_by_position
    )
    flags = "i" if "".join(words).isascii() else "iu"
    return f"(?{flags}:(?={prefix_pattern})(?:{'|'.join(map(re.escape, words))})(?!{_LETTER}))"
