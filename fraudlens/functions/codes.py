"""Business code lists of the card feeds, and predicates over them.

All values are defaults: every operator that uses one takes it as a parameter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Authorization outcome codes (after trimming).
SALE_CODES = ("SA", "SB", "SC")
DECLINE_CODES = ("DA", "DB", "DC")
AUTH_CODES = SALE_CODES + DECLINE_CODES
SPECIAL_OUTCOME = "XS"
PAYMENT_CODE = "PY"

# Identity and geography.
PLACEHOLDER_FAMILY = "0000000000000000"
HOME_COUNTRY = "840"
MIN_MATCH_SCORE = 80

# Fraud case handling: queues that are not fraud work, and loss-type classes.
EXCLUDED_QUEUES = ("ADM", "TST")
LOSS_LOST_STOLEN = ("01", "02")
LOSS_CARD_NOT_PRESENT = ("05",)
LOSS_OTHER = ("03", "04", "06", "07")
LOSS_FIRST_PARTY = "09"

# Statement write-off statuses, in output order: fraud, bankruptcy, aged, other.
WRITEOFF_CLASSES = (("fraud", "ZF"), ("bankrupt", "ZB"), ("aged", "ZA"), ("other", "ZO"))

# Profile change types and the maintenance codes that make them up.
CHANGE_TYPES = (
    ("address", ("ADR",)),
    ("email", ("EML",)),
    ("home_phone", ("HPH",)),
    ("business_phone", ("BPH",)),
    ("rush_card", ("RSH",)),
    ("new_card", ("NWC",)),
    ("pin", ("PIN",)),
    ("security_answer", ("SQA",)),
    ("credit_line", ("CLI", "CLD")),
    ("birth_date", ("DOB", "DBC")),
    ("name", ("NAM", "NMC")),
    ("national_id", ("NID", "NIC")),
)

# Entry modes considered for the top entry-mode feature.
TOP_ENTRY_MODES = ("01", "05", "07", "81")

# Columns of the authorization feed that carry codes and are trimmed at ingest.
AUTH_CODE_COLUMNS = (
    "outcome_code", "special_condition", "security_level", "ecommerce_indicator",
    "channel_tag", "strategy", "entry_mode", "card_code_result", "address_result",
    "merchant_id",
)


def trimmed(col: str | Column) -> Column:
    return F.trim(F.col(col) if isinstance(col, str) else col)


def is_blank(col: str | Column) -> Column:
    """True for null, empty or all-space strings."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (F.trim(c) == "")


def non_blank(col: str | Column) -> Column:
    """True only for strings with a non-space character (null is false)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.trim(c) != "", F.lit(False))


def blank_to_null(col: str | Column) -> Column:
    """Trimmed value, or null when the value is blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.trim(c) != "", F.trim(c))


def in_codes(col: str | Column, codes) -> Column:
    """Null-safe membership test: null values are never members."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.isin(list(codes)), F.lit(False))


def pad_entry_mode(col: str | Column) -> Column:
    """Trim an entry mode and left-pad a one-character value with 0."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when(F.length(c) == 1, F.lpad(c, 2, "0")).otherwise(c)


def classify_codes(col: str | Column, classes, default=None) -> Column:
    """Map code lists to labels: ``classes`` is a sequence of (label, codes)."""
    expr = None
    for label, codes in classes:
        cond = in_codes(col, codes if not isinstance(codes, str) else (codes,))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def card_prefix(col: str | Column, n: int) -> Column:
    """First ``n`` characters of a trimmed card number."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(F.trim(c), 1, n)
