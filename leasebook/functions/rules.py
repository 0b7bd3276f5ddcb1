"""Column expressions for the ledger's business rules.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasebook.schemas import MONEY, TOTAL

# Business time zone: days and months of payments are counted at +07:00.
BUSINESS_TZ = "Asia/Ho_Chi_Minh"
# Electricity rate used when a sheet or a legacy bill gives none (VND per kWh).
DEFAULT_ELECTRIC_RATE = "4000.00"
# Days-left thresholds of the expiry alert levels, in the order they are tested.
ALERT_LEVELS = (("expired", 0), ("danger", 7), ("urgent", 30), ("warning", 60))
# Alerts are raised for anything expiring within this many days.
ALERT_WINDOW_DAYS = 60


def col(c) -> Column:
    """A column name or Column as a Column."""
    return F.col(c) if isinstance(c, str) else c


def as_date(value) -> Column:
    """A date parameter (``'2026-10-20'``, ``date`` or a Column) as a date Column."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def money(c) -> Column:
    """Exact money value, ``decimal(14,2)``, rounded half up."""
    return col(c).cast(MONEY)


def total(c) -> Column:
    """Exact money total, ``decimal(18,2)``."""
    return col(c).cast(TOTAL)


def zero_money() -> Column:
    """Zero as ``decimal(14,2)``."""
    return F.lit(0).cast(MONEY)


def non_negative(c) -> Column:
    """``greatest(0, c)`` keeping the decimal type of ``c``."""
    return F.greatest(F.lit(0).cast(MONEY), col(c))


def period_text(date_col) -> Column:
    """Billing period text ``YYYY-MM`` of a date."""
    return F.date_format(col(date_col), "yyyy-MM")


def period_first_day(period) -> Column:
    """First day of a ``YYYY-MM`` period as a date."""
    return F.to_date(F.concat(col(period), F.lit("-01")))


def shift_period(period: str, months: int) -> str:
    """``YYYY-MM`` moved by a number of calendar months (driver-side parameter math)."""
    year, month = (int(x) for x in period.split("-"))
    index = year * 12 + (month - 1) + months
    return f"{index // 12:04d}-{index % 12 + 1:02d}"


def period_range(first: str, last: str) -> list[str]:
    """Every ``YYYY-MM`` from ``first`` to ``last`` inclusive (parameters, not data)."""
    out, cur = [], first
    while cur <= last:
        out.append(cur)
        cur = shift_period(cur, 1)
    return out


def business_month(ts) -> Column:
    """Calendar month ``YYYY-MM`` of a UTC instant at the business time zone."""
    return F.date_format(F.from_utc_timestamp(col(ts), BUSINESS_TZ), "yyyy-MM")


def business_day(ts) -> Column:
    """Calendar date of a UTC instant at the business time zone."""
    return F.to_date(F.from_utc_timestamp(col(ts), BUSINESS_TZ))


def business_month_bounds(period: str) -> tuple[Column, Column]:
    """Half-open UTC bounds ``[start, end)`` of a business-time calendar month."""
    start = F.to_utc_timestamp(F.lit(f"{period}-01 00:00:00").cast("timestamp"), BUSINESS_TZ)
    nxt = shift_period(period, 1)
    end = F.to_utc_timestamp(F.lit(f"{nxt}-01 00:00:00").cast("timestamp"), BUSINESS_TZ)
    return start, end


def lease_is_current(status, start, end, as_of, exclude_draft: bool = False) -> Column:
    """A lease counts as current on ``as_of``.

    The workbench rule (``exclude_draft=False``) ignores the stored draft and active
    values: anything not terminated and dated around the day counts. The audit rule
    (``exclude_draft=True``) also drops drafts.
    """
    day = as_date(as_of)
    dated = (col(start) <= day) & (day <= col(end))
    blocked = ["terminated", "draft"] if exclude_draft else ["terminated"]
    return (~col(status).isin(*blocked)) & dated


def effective_lease_status(status, start, end, as_of) -> Column:
    """terminated when stored so, else active within its dates, else expired."""
    day = as_date(as_of)
    return (F.when(col(status) == "terminated", F.lit("terminated"))
            .when((col(start) <= day) & (day <= col(end)), F.lit("active"))
            .otherwise(F.lit("expired")))


def alert_level(days_left) -> Column:
    """Expiry alert level from days left: expired, danger, urgent, warning or safe."""
    expr = None
    for level, limit in ALERT_LEVELS:
        cond = col(days_left) < limit if level == "expired" else col(days_left) <= limit
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    return expr.otherwise(F.lit("safe"))


def natural_key(c) -> Column:
    """Sort key comparing text case-insensitively with digit runs as numbers.

    The trimmed, lower-cased text is split into digit and non-digit runs; each digit
    run becomes its length (3 digits) followed by the digits without leading zeros,
    so ``9 < 10`` and ``P2 < P10`` under plain string order.
    """
    text = F.lower(F.trim(col(c)))
    runs = F.regexp_extract_all(text, F.lit(r"(\d+|\D+)"), 1)

    def encode(run: Column) -> Column:
        stripped = F.regexp_replace(run, r"^0+(?=\d)", "")
        return F.when(run.rlike(r"^\d"),
                      F.concat(F.lpad(F.length(stripped).cast("string"), 3, "0"), stripped)
                      ).otherwise(run)

    return F.array_join(F.transform(runs, encode), "")


def blank_last(c) -> Column:
    """1 for a null or blank text (sorted last), else 0."""
    return F.when(F.coalesce(F.trim(col(c)), F.lit("")) == "", F.lit(1)).otherwise(F.lit(0))


def due_key(invoice_due, record_due, coverage_start, period_start, issued_at) -> Column:
    """Date that orders invoices oldest first: the first known of its due dates."""
    parts = [col(invoice_due), col(record_due), col(coverage_start)]
    if period_start is not None:
        parts.append(col(period_start))
    parts.append(F.to_date(col(issued_at)))
    return F.coalesce(*parts)


def invoice_status_from_paid(paid, total_amount) -> Column:
    """Report status: unpaid when nothing paid, partial below the total, else paid."""
    return (F.when(col(paid) <= 0, F.lit("unpaid"))
            .when(col(paid) < col(total_amount), F.lit("partial"))
            .otherwise(F.lit("paid")))


def posting_status(paid, total_amount) -> Column:
    """Status after posting: paid when the total is reached, partial when some is paid."""
    return (F.when((col(total_amount) > 0) & (col(paid) >= col(total_amount)), F.lit("paid"))
            .when(col(paid) > 0, F.lit("partial"))
            .otherwise(F.lit("unpaid")))


def deposit_status(deposit_status_col, status, start, end, ended_at, as_of) -> Column:
    """Deposit state by the display rule.

    An explicit refunded, forfeited or refundable value wins (an explicit held does
    not); a draft or current lease holds its deposit; a terminated lease forfeits it
    when ended before its end date, else it is refundable; otherwise refundable.
    """
    explicit = F.trim(col(deposit_status_col))
    current = lease_is_current(status, start, end, as_of)
    return (F.when(explicit.isin("refunded", "forfeited", "refundable"), explicit)
            .when((col(status) == "draft") | current, F.lit("held"))
            .when(col(status) == "terminated",
                  F.when(col(ended_at) < col(end), F.lit("forfeited")).otherwise(F.lit("refundable")))
            .otherwise(F.lit("refundable")))


def is_uuid(c) -> Column:
    """Text of the 8-4-4-4-12 hexadecimal shape."""
    return col(c).rlike(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")


def is_period_text(c) -> Column:
    """``YYYY-MM`` with a month of 01..12."""
    return col(c).rlike(r"^\d{4}-(0[1-9]|1[0-2])$")


def digits_only(c) -> Column:
    """Text made of ASCII digits only."""
    return col(c).rlike(r"^[0-9]+$")


def top_by(df, keys: list[str], order: list, payload: list[str], latest: bool = True):
    """One row per ``keys``: the row with the largest (or smallest) ``order`` tuple.

    Written as ``groupBy().agg(max(struct))`` so Spark aggregates partially on the map
    side before the shuffle; a hot key costs one small struct per map task, not a
    sort of all its rows. ``order`` must end with a unique column to break ties.
    """
    pick = F.max if latest else F.min
    order_cols = [col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    packed = F.struct(*order_cols, F.struct(*[col(p) for p in payload]).alias("_row"))
    return (df.groupBy(*keys).agg(pick(packed).alias("_top"))
            .select(*keys, *[F.col("_top._row")[p].alias(p) for p in payload]))


# ---------------------------------------------------------------- input normalisation

# Longest stored file name of an attached document.
MAX_FILE_NAME = 255


def clean_text(c) -> Column:
    """Trimmed text, null when blank."""
    return F.when(F.trim(col(c)) != "", F.trim(col(c)))


def strict_date(c) -> Column:
    """A ``YYYY-MM-DD`` text as a date only when it names a real calendar day, else null."""
    text = F.trim(col(c))
    parsed = F.try_to_timestamp(text, F.lit("yyyy-MM-dd"))
    day = F.to_date(parsed)
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$") & (F.date_format(day, "yyyy-MM-dd") == text), day)


def document_filename(c) -> Column:
    """Last path segment of an uploaded file path, at most 255 characters."""
    last = F.element_at(F.split(F.regexp_replace(col(c), r"\\", "/"), "/"), -1)
    return F.substring(clean_text(last), 1, MAX_FILE_NAME)


def room_key(c) -> Column:
    """Room number as compared for uniqueness: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))


def non_negative_amount(c) -> Column:
    """A text or number as an exact amount when it is a number >= 0, else null."""
    amount = F.try_to_number(F.regexp_replace(F.trim(col(c).cast("string")), ",", ""),
                             F.lit("9999999999999999.99")).cast(MONEY)
    return F.when(amount >= 0, amount)
