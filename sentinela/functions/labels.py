"""Canonical forms of free-text labels, for audits and model features.

Reports keep labels exactly as stored; these keys only group spellings that
a person would read as the same label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sentinela.schemas import RISK_LEVELS

# Upper-case accented letters and their plain forms.
ACCENTED = "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
PLAIN = "AAAAAACEEEEIIIINOOOOOUUUUY"


def plain_upper(text: Column) -> Column:
    """Trimmed, upper-case text without accents, in composed or decomposed form, and single-spaced."""
    upper = F.translate(F.upper(text), ACCENTED, PLAIN)
    no_marks = F.regexp_replace(upper, r"\p{M}", "")
    return F.trim(F.regexp_replace(no_marks, r"[\s\p{Z}]+", " "))


def place_name(text: Column) -> Column:
    """A place's name in capitals, without accents (composed or decomposed) or surrounding white space.

    Blanks inside the name stay, so longer text that contains a name is another name.
    """
    plain = F.translate(F.upper(text), ACCENTED, PLAIN)
    return F.regexp_replace(plain, r"\A[\s\p{Z}\p{M}]+|[\s\p{Z}\p{M}]+\z|\p{M}+", "")


def canonical_risk(text: Column) -> Column:
    """The risk level a spelling stands for (``alto``, `` ALTO``, ``CRÍTICO``...), else null."""
    key = plain_upper(text)
    return F.when(key.isin(RISK_LEVELS), key)
