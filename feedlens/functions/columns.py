"""Column expressions over the raw logs.

All of them are built-in Spark expressions, so they run inside whole-stage
codegen; none of them throws under ANSI mode on dirty input.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped by "trim" in the logs' producers: every code point up to
# and including U+0020 (space), i.e. the ASCII control characters and space.
CONTROL_CHARS = "".join(chr(code) for code in range(0x21))

# Event names the report counts, compared exactly (case-sensitive).
EXPOSURE_EVENTS = ("content_exposure", "channel_item_exposure")
CLICK_EVENT = "content_click"
DWELL_EVENT = "page_stay_time"
# Pages whose dwell time the report sums: feed, video details, article details.
DWELL_PAGES = ("page_main_command", "Page_video_details", "Page_graphic_details")

# Oldest client version whose events the report and the action table accept.
MIN_CLIENT_VERSION = "1.0.7"

# Optional sign and spaces, digits, optional fraction: group 1 is the integer part.
_INT_PART = r"^\s*([+-]?\d+)(\.\d*)?\s*$"
# Decimal digits with optional sign, fraction and exponent, control characters or spaces around them.
_DECIMAL = r"^[\x00-\x20]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[\x00-\x20]*\z"


def strip_control(c: Column) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs, spaces, NULs)."""
    return F.btrim(c, F.lit(CONTROL_CHARS))


def day_of(stat_date: Column) -> Column:
    """The ``yyyyMMdd`` day of an arrival-hour partition value ``yyyyMMddHH``."""
    return F.substring(stat_date, 1, 8)


def version_gate(pkg_ver: Column, minimum: str = MIN_CLIENT_VERSION) -> Column:
    """Client version test as the feed has always applied it: a text comparison.

    ``'1.0.10' >= '1.0.7'`` is false as text; see :func:`numeric_version_gate`
    for the numeric reading. NULL versions fail.
    """
    return F.coalesce(pkg_ver >= F.lit(minimum), F.lit(False))


def version_filter(pkg_ver: Column, minimum: str = MIN_CLIENT_VERSION) -> Column:
    """The text version gate as a plain comparison, for ``where`` clauses.

    Equivalent to :func:`version_gate` as a filter (NULL rows drop either
    way), and simple enough for Spark to push into the Parquet scan.
    """
    return pkg_ver >= F.lit(minimum)


def client_gate(pkg_ver: Column, version_order: str = "text", minimum: str = MIN_CLIENT_VERSION) -> Column:
    """Filter predicate of the client version gate in the chosen order.

    ``"text"`` (the default) is the feed's long-standing text comparison, in
    which ``'1.0.10'`` fails; ``"numeric"`` compares the dotted integer parts,
    so ``'1.0.10'`` passes and malformed versions fail.
    """
    if version_order == "text":
        return version_filter(pkg_ver, minimum)
    if version_order == "numeric":
        return F.coalesce(numeric_version_gate(pkg_ver, minimum), F.lit(False))
    raise ValueError(f"version_order must be 'text' or 'numeric', got {version_order!r}")


def numeric_version_gate(pkg_ver: Column, minimum: str = MIN_CLIENT_VERSION) -> Column:
    """Compare dotted integer versions part by part, a missing part counting as 0.

    NULL when the version is NULL, empty or has a part that is not an integer.
    """
    parts = F.split(pkg_ver, r"\.", -1)
    ok = F.forall(parts, lambda p: p.rlike(r"^[0-9]+\z"))
    target = [p.lstrip("0") for p in minimum.split(".")]

    def number(digits: Column) -> Column:
        """Digits without leading zeros as (length, text), which order like integers of any size."""
        return F.struct(F.length(digits).alias("n"), digits.alias("digits"))

    nums = F.transform(parts, lambda p: number(F.regexp_replace(p, "^0+", "")))
    # Pad with zeros to the target's length; Spark orders arrays element by element.
    padded = F.concat(
        nums,
        F.array_repeat(number(F.lit("")), F.greatest(F.lit(0), F.lit(len(target)) - F.size(parts))),
    )
    ref = F.array(*[number(F.lit(t)) for t in target])
    return F.when(pkg_ver.isNull() | (pkg_ver == "") | ~ok, F.lit(None).cast("boolean")).otherwise(padded >= ref)


def int_part(c: Column) -> Column:
    """Integer part of a decimal text (``'12.7'`` gives 12, ``'-5'`` gives -5).

    Any other text, or a value beyond the bigint range, gives NULL.
    """
    return F.regexp_extract(c, _INT_PART, 1).try_cast("bigint")


def decimal_number(c: Column) -> Column:
    """The value of a decimal number's text, spaces around it allowed; NULL for any other text.

    A plain cast also takes suffixes and other notations (``'12d'``, ``'5f'``, ``'0x1p3'``) for numbers.
    """
    return F.when(c.rlike(_DECIMAL), c.try_cast("double"))


def is_nonzero_number(c: Column) -> Column:
    """True when the text reads as a decimal number other than zero (``' 12'`` passes)."""
    return F.coalesce(decimal_number(c) != F.lit(0.0), F.lit(False))


def digits_only(c: Column) -> Column:
    """Keep the digits of a time text: ``'2018-07-01 10:00:00'`` gives ``20180701100000``."""
    return F.regexp_replace(c, r"[^0-9]", "")


def epoch_ms_13(c: Column) -> Column:
    """Epoch milliseconds from a text of exactly 13 digits, else NULL."""
    return F.when(c.rlike(r"^[0-9]{13}\z"), c.try_cast("bigint"))
