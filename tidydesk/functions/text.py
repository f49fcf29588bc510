"""Text normalisation: trimming, case, names and category labels. Only spaces (U+0020) are trimmed."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidydesk.functions import ColumnOrName


def folded(text: ColumnOrName) -> Column:
    """Trim and lower-case the text to normalise ids and spellings for comparison."""
    return F.lower(F.trim(text))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return F.coalesce(F.trim(text), F.lit("")) == ""


def sentence_case(text: ColumnOrName) -> Column:
    """Trim the text and convert it to sentence case: ``TEAM BETA`` becomes ``Team beta``."""
    trimmed = F.trim(text)
    return F.concat(
        F.upper(F.substring(trimmed, 1, 1)), F.lower(F.substr(trimmed, F.lit(2)))
    )


def title_case(text: ColumnOrName) -> Column:
    """Trim the text and capitalise each sequence of letters: ``o'neil`` becomes ``O'Neil``."""
    trimmed = F.trim(text)
    # initcap only treats spaces as word boundaries, so temporarily insert one before each sequence of letters.
    spaced = F.regexp_replace(trimmed, r"\p{L}+", " $0")
    capitalised = F.regexp_replace(F.initcap(spaced), r" (?=\p{L})", "")
    return F.when(trimmed.rlike(r"[^\p{L} ]\p{L}"), capitalised).otherwise(
        F.initcap(trimmed)
    )


def words(text: ColumnOrName) -> Column:
    """Tokenise text into lower-case words and emoji. Han, Hiragana and Katakana are split by character."""
    pattern = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{So}]|[\p{L}\p{M}\p{N}]+"
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


@dataclass(frozen=True)
class NameFallbacks:
    """Fallback values for when the first name, the last name or both are blank."""

    first: str
    last: str
    both: str


def merge_name(
    first_name: ColumnOrName, last_name: ColumnOrName, fallbacks: NameFallbacks
) -> Column:
    """Concatenate the sentence-cased first and last names with a space. The result is never null."""
    parts = [
        F.when(is_blank(part), fallback).otherwise(sentence_case(part))
        for part, fallback in (
            (first_name, fallbacks.first),
            (last_name, fallbacks.last),
        )
    ]
    return F.when(is_blank(first_name) & is_blank(last_name), fallbacks.both).otherwise(
        F.concat_ws(" ", *parts)
    )


@dataclass(frozen=True)
class Categories:
    """Canonical labels mapped to their normalised spellings, with a default label for unmatched values."""

    spellings: Mapping[str, tuple[str, ...]]
    default: str

    @classmethod
    def flag(
        cls, yes: tuple[str, ...], no: tuple[str, ...], default: str
    ) -> "Categories":
        """Create the categories for a ``Yes``/``No`` flag."""
        return cls({"Yes": yes, "No": no}, default)

    @property
    def labels(self) -> list[str]:
        """All possible labels, including the default."""
        return list(dict.fromkeys([*self.spellings, self.default]))

    def match(self, text: ColumnOrName) -> Column:
        """Return the canonical label for a known spelling, otherwise null."""
        entries = [
            F.lit(part)
            for label, spellings in self.spellings.items()
            for spelling in spellings
            for part in (spelling, label)
        ]
        return F.try_element_at(F.create_map(*entries), folded(text))

    def label(self, text: ColumnOrName) -> Column:
        """Return the canonical label for a known spelling, otherwise the default."""
        return F.coalesce(self.match(text), F.lit(self.default))
