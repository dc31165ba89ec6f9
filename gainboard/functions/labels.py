"""Convert the service's slugs to stored names, and normalize player names for matching."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from gainboard.functions.values import typed_literal

Overrides = Mapping[str, str] | None
"""Mapping from slug to stored name, for exceptions to the default conversion."""


def metric_label(slug: Column | str) -> Column:
    """Convert a boss or activity slug to its stored name: `3rd_ka'veth` becomes `3Rd Ka'Veth`.

    Underscores become spaces, and each letter not preceded by another letter is capitalized.
    """
    words = F.replace(slug, F.lit("_"), F.lit(" "))
    # initcap only treats spaces as word boundaries, so temporarily add one after each non-letter.
    padded = F.initcap(F.regexp_replace(words, r"(\P{L})", "$1 "))
    title_cased = F.regexp_replace(padded, r"(\P{L}) ", "$1")
    return F.when(F.rlike(slug, F.lit("[^a-z_]")), title_cased).otherwise(
        F.initcap(words)
    )


def enum_name(slug: Column | str, overrides: Overrides = None) -> Column:
    """Convert a skill or account build slug to its stored name: `star_lore` becomes `StarLore`.

    Entries in `overrides` take precedence over the default conversion.
    """
    default_name = F.replace(metric_label(slug), F.lit(" "))
    if not overrides:
        return default_name
    override_map = typed_literal(dict(overrides), "map<string, string>")
    return F.coalesce(F.try_element_at(override_map, slug), default_name)


def name_key(rsn: Column | str) -> Column:
    """Normalize a player name's case and separators, which the game does not distinguish."""
    return F.trim(F.regexp_replace(F.lower(rsn), "[ \u00a0_-]+", " "))
