"""Column layouts of the claim extracts and the names of the stored tables.

Claim files are positional: field i of a line is column i of its layout.
Every claim field is text, exactly as delivered; amounts are parsed only
when a query needs them.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class ClaimLayout:
    """Positional layout of one claim kind."""

    kind: str
    columns: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def optional(self) -> tuple[str, ...]:
        return tuple(c for c in self.columns if c not in self.required)

    @property
    def n_required(self) -> int:
        """Number of leading positions a line must have to be loadable."""
        return max(self.columns.index(c) for c in self.required) + 1

    def position(self, column: str) -> int:
        return self.columns.index(column)


# Care claims, file positions 0 to 14.
CARE = ClaimLayout(
    kind="care",
    columns=(
        "lidano", "baDat", "prestatie", "farmprod", "bed", "gev", "hnummer",
        "lnum2", "modn", "norm2", "perstus", "verstrNr", "verstrSpec",
        "voorsNr", "voorsSpec",
    ),
    required=("lidano", "baDat", "prestatie"),
)

# Pharmacy claims, file positions 0 to 16.
PHARMACY = ClaimLayout(
    kind="pharmacy",
    columns=(
        "lidano", "prestatie", "farmprod", "modn", "baDat", "dateInd", "bed",
        "gev", "perstus", "lnum1", "lnum2", "verstrNr", "verstrSpec",
        "voorsNr", "voorsSpec", "apothekerTia", "apothekerSpec",
    ),
    required=("lidano", "prestatie", "baDat"),
)

LAYOUTS = {"care": CARE, "pharmacy": PHARMACY}

# Pseudonym that collects claims not linked to a known member.
UNLINKED_MEMBER = "L0000000000"

# Stored table names, as they appear in a data folder (`<folder>/<name>.parquet`).
CARE_CLAIMS = "care_claims"
PHARMACY_CLAIMS = "pharmacy_claims"
CLAIM_FILE_LINES = "claim_file_lines"
LEGACY_CATALOG_LINES = "legacy_catalog_lines"
CURRENT_CATALOG_LINES = "current_catalog_lines"
PROCEDURE_LINES = "procedure_lines"
INTERACTION_RULES = "interaction_rules"
CLAIM_TAGS = "claim_tags"
