"""Projections that give 'no value' one form.

`normalize_claims` is for storage and joins (empty optional field -> NULL);
`format_claims` is for display (NULL -> ''). Both are a single projection
that Spark fuses with the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..layouts import ClaimLayout

# The display name the original event output used for the second norm code.
COMPAT_NORM2_NAME = "nom2"


def normalize_claims(claims: DataFrame, layout: ClaimLayout) -> DataFrame:
    """Empty optional fields become NULL; required fields and every other
    value are copied exactly (no trimming, no case change)."""
    return claims.select(
        *[
            F.col(c) if c in layout.required else F.nullif(F.col(c), F.lit("")).alias(c)
            for c in layout.columns
        ]
    )


def format_claims(claims: DataFrame, layout: ClaimLayout, compat: bool = False) -> DataFrame:
    """Every claim field as display text, a missing value shown as ''.

    With `compat`, the norm2 column carries its historical output name nom2.
    """
    out = []
    for c in layout.columns:
        name = COMPAT_NORM2_NAME if compat and c == "norm2" else c
        out.append(F.coalesce(F.col(c), F.lit("")).alias(name))
    return claims.select(*out)
