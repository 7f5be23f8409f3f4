"""Price expressions: VAT flag and totals, the house price scaling rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Romanian VAT rate applied to prices flagged TVA.
VAT_RATE = 0.19
VAT_YES, VAT_NO = "TVA", "Fara TVA"


def vat_flag(notes: Column, marker: str = VAT_YES) -> Column:
    """``TVA`` when any note contains the marker (case-sensitive), else ``Fara TVA``."""
    hit = F.exists(F.coalesce(notes, F.array().cast("array<string>")), lambda n: n.contains(marker))
    return F.when(hit, F.lit(VAT_YES)).otherwise(F.lit(VAT_NO))


def total_with_vat(price: Column, vat: Column, rate: float = VAT_RATE) -> Column:
    """``price + price * rate`` for ``TVA``, the price for ``Fara TVA``, else null."""
    return F.when(vat == VAT_YES, price + price * rate).when(vat == VAT_NO, price)


def scaled_usd_price(text: Column, marker: str = "USD", threshold: float = 10000.0) -> Column:
    """House price text such as ``USD125.000`` read by the site's rule.

    The digits around the first dot after the marker are read as a decimal,
    times 1000, and times 1000 again while still below ``threshold``; rounded
    to cents. ``USD1.250.000`` gives 1250000 and ``USD9.500`` gives 9500000.
    """
    pattern = f"{marker}([0-9]+\\.[0-9]+)"
    raw = F.when(text.rlike(pattern), F.regexp_extract(text, pattern, 1).try_cast("double") * 1000)
    return F.round(F.when(raw < threshold, raw * 1000).otherwise(raw), 2)
