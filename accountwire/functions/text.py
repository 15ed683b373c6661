"""Cleaning and masking of free text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from accountwire.functions.columns import as_column

_SEGMENT_LENGTH = 32
_NUM_WINDOWS = 4
_WHITE_SPACE = "[ \t\r\n\u00a0]+"


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def replace_line_breaks(text: Column | str, replacement: str) -> Column:
    """Replace each carriage return and each line feed with ``replacement``."""
    replacement_col = F.lit(replacement)
    return F.replace(
        F.replace(text, F.lit("\r"), replacement_col), F.lit("\n"), replacement_col
    )


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_code(text: Column | str) -> Column:
    """Remove spaces and hyphens and upper-case ASCII letters, so equivalent codes compare equal."""
    return F.translate(text, string.ascii_lowercase + " -", string.ascii_uppercase)


def collapse_whitespace(
    text: Column | str, whitespace_pattern: str = _WHITE_SPACE
) -> Column:
    """Collapse each run of whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, whitespace_pattern, " "))


def _icu_normalize(method: str, text: Column) -> Column:
    # Spark has no Unicode normalisation function but ships ICU. ASCII text is already normalised.
    normalized = F.reflect(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), text, F.lit(False)
    )
    return F.when(F.octet_length(text) > F.length(text), normalized).otherwise(text)


def normalize_text(text: Column | str) -> Column:
    """Normalise to NFC, collapse whitespace and apply full Unicode upper-casing; null if empty."""
    return null_if_empty(
        F.upper(collapse_whitespace(_icu_normalize("compose", as_column(text))))
    )


def match_key(text: Column | str) -> Column:
    """Return only the letters and digits, upper-cased and unaccented, or null if there are none."""
    decomposed = _icu_normalize("decompose", as_column(text))
    return null_if_empty(F.upper(F.regexp_replace(decomposed, r"[^\p{L}\p{N}]+", "")))


def typo_keys(text: Column) -> Column:
    """Build structs of a hash ``key`` and ``is_anchor``, for matching strings within one edit.

    Two strings share a key that is an anchor for at least one of them if and only if they are equal
    or differ by one insertion, deletion, substitution or adjacent transposition, so matches need no
    verification. Each key encodes its position, and the text outside its segment is reduced to a
    single hash, which keeps long strings cheap.
    """

    def build_segment_keys(start: Column) -> Column:
        def hash_context(width: int) -> Column:
            return F.xxhash64(
                F.left(text, start - 1), F.lit("|"), F.substr(text, start + width)
            )

        def slice_segment(width: int) -> Column:
            return F.substr(text, start, F.lit(width))

        def build_key(key_type: str, is_anchor: bool, *parts: Column) -> Column:
            digest = F.xxhash64(F.lit(key_type), start, *parts)
            return F.struct(digest.alias("key"), F.lit(is_anchor).alias("is_anchor"))

        def build_edit_keys(segment: Column) -> Column:
            chars = segment["chars"]
            context_hash = segment["rest"]

            def build_keys_at(position: Column) -> Column:
                char, next_char = (
                    F.substr(chars, position + offset, F.lit(1)) for offset in (0, 1)
                )
                without_char = F.overlay(chars, F.lit(""), position, 1)
                sorted_pair = F.concat(
                    F.least(char, next_char), F.greatest(char, next_char)
                )
                return F.array(
                    build_key("whole", False, context_hash, without_char),
                    build_key("replaced", True, context_hash, position, without_char),
                    build_key(
                        "swapped",
                        True,
                        context_hash,
                        position,
                        F.overlay(chars, sorted_pair, position, 2),
                    ),
                )

            return F.flatten(
                F.transform(F.sequence(F.lit(1), F.length(chars)), build_keys_at)
            )

        # Segments overlap by one character to handle a transposition or deletion at a boundary.
        segment = F.struct(
            slice_segment(_SEGMENT_LENGTH + 1).alias("chars"),
            hash_context(_SEGMENT_LENGTH + 1).alias("rest"),
        )
        exact_key = build_key(
            "whole", True, hash_context(_SEGMENT_LENGTH), slice_segment(_SEGMENT_LENGTH)
        )
        return F.array_append(
            F.transform(F.array(segment), build_edit_keys)[0], exact_key
        )

    segment_starts = F.sequence(
        F.lit(1), F.greatest(F.length(text), F.lit(1)), F.lit(_SEGMENT_LENGTH)
    )
    return F.flatten(F.transform(segment_starts, build_segment_keys))


def typo_blocking_keys(text: Column) -> Column:
    """Build a few blocking keys, such that strings within one edit share at least one.

    Each key hashes the text outside one window. Windows overlap by a character, so any edit falls
    within one. Their boundaries depend on the shorter string of a pair, so keys are built for both
    this string's length and that length minus one.
    """

    def hash_outside_window(length: Column, window: int) -> Column:
        start, end = (
            F.floor(length * n / _NUM_WINDOWS).cast("int") for n in (window, window + 1)
        )
        prefix = F.left(text, start)
        suffix = F.right(text, length - end - 1)
        return F.xxhash64(length, prefix, F.lit(window), suffix)

    lengths = F.length(text), F.length(text) - 1
    return F.array(
        *(
            hash_outside_window(length, window)
            for length in lengths
            for window in range(_NUM_WINDOWS)
        )
    )


def keyed_digest(text: Column | str, secret: Column) -> Column:
    """Return a deterministic SHA-256 pseudonym that cannot be guessed without the secret."""
    return F.sha2(F.concat(secret, text), 256)


def mask_all_but_last(text: Column | str, num_visible: int) -> Column:
    """Mask all but the last ``num_visible`` characters, or all of them if there are no others."""
    length = F.length(text)
    num_masked = F.when(length > num_visible, length - num_visible).otherwise(length)
    return F.concat(F.repeat(F.lit("*"), num_masked), F.substr(text, num_masked + 1))
