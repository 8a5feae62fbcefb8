"""Scalar column functions used across the jobs.

All helpers return Spark ``Column`` expressions; none runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(text, sep: str = " ") -> Column:
    """Split ``text`` at every occurrence of the literal ``sep`` the way ``String.split`` does on
    the JVM: inner and leading empty pieces stay, trailing empty pieces are dropped, an empty text
    gives one empty piece and a text made only of separators gives no pieces."""
    c = _col(text)
    esc = "".join("\\" + ch if ch in r".^$|?*+()[]{}\/" else ch for ch in sep)
    stripped = F.regexp_replace(c, f"({esc})+$", "")
    return (F.when(c.isNull(), F.lit(None))
            .when((c != F.lit("")) & (stripped == F.lit("")), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, esc, -1)))


def java_string_hash(text) -> Column:
    """The JVM ``String.hashCode`` over Unicode code points, as a signed 32-bit int:
    ``h = 31 * h + c`` with wrap-around.  Kept in a long reduced modulo 2^32 at each step, so
    no intermediate overflows."""
    chars = F.regexp_extract_all(_col(text), F.lit("(?s)(.)"), 1)
    folded = F.aggregate(
        F.transform(chars, _code_point),
        F.lit(0).cast("long"),
        lambda acc, c: F.pmod(acc * 31 + c, F.lit(4294967296)),
    )
    return _to_int32(folded)


def _code_point(ch: Column) -> Column:
    # The Unicode code point of a one-character string.
    return F.conv(F.hex(F.encode(ch, "UTF-32")), 16, 10).cast("long")


def _to_int32(unsigned32: Column) -> Column:
    return F.when(unsigned32 >= F.lit(2147483648), unsigned32 - F.lit(4294967296)).otherwise(unsigned32).cast("int")


def times_int32(value: Column, factor: int) -> Column:
    """Signed 32-bit product with wrap-around."""
    return _to_int32(F.pmod(value.cast("long") * F.lit(factor), F.lit(4294967296)))


def zero_padded(value: Column, width: int) -> Column:
    """Text with zeros in front up to ``width`` characters; longer text stays whole."""
    text = value.cast("string")
    return F.when(F.length(text) < width, F.lpad(text, width, "0")).otherwise(text)


def bitmap_bit(user_id, bits_log2: int = 29, multiplier: int = 61) -> Column:
    """Bit position of a user in the one-hash visitor bitmap: over the decimal text of the id without sign,
    ``h = h * multiplier + char code``, taken modulo ``2 ** bits_log2`` (the low bits of the
    wrapping 64-bit computation)."""
    modulus = 1 << bits_log2
    chars = F.split(F.translate(_col(user_id).cast("string"), "-", ""), "")
    return F.aggregate(chars, F.lit(0).cast("long"),
                       lambda acc, ch: F.pmod(acc * multiplier + F.ascii(ch).cast("long"), F.lit(modulus)))


def epoch_seconds_to_ts(c) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(_col(c))


def epoch_millis_to_ts(c) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(_col(c))


def floor_to(c, step) -> Column:
    """Largest multiple of ``step`` not above ``c`` (works for negative values too)."""
    c = _col(c)
    return c - F.pmod(c, F.lit(step))


def letter_digit_tokens(text) -> Column:
    """Maximal runs of Unicode letters and decimal digits, lower-cased."""
    return F.transform(F.regexp_extract_all(_col(text), F.lit(r"([\p{L}\p{Nd}]+)"), 1), lambda t: F.lower(t))


def share_remark(entries: Column, total: Column, top: int = 2, n_labels: Column | None = None) -> Column:
    """``'name p%, name p%[, other q%]'`` from an array of ``struct(cnt, name)`` sorted by the
    caller: the first ``top`` labels with their truncated percentage of ``total`` and, when more
    labels exist (``n_labels``, by default the array size), ``other`` with 100 minus the shown
    percentages."""
    head = F.slice(entries, 1, top)
    pcts = F.transform(head, lambda e: F.floor(e["cnt"] * 100 / total).cast("long"))
    items = F.transform(F.arrays_zip(head.alias("e"), pcts.alias("p")),
                        lambda z: F.concat(z["e"]["name"], F.lit(" "), z["p"].cast("string"), F.lit("%")))
    shown = F.aggregate(pcts, F.lit(0).cast("long"), lambda a, p: a + p)
    other = F.concat(F.lit("other "), (F.lit(100) - shown).cast("string"), F.lit("%"))
    n = F.size(entries) if n_labels is None else n_labels
    return F.when(n > top,
                  F.array_join(F.concat(items, F.array(other)), ", ")).otherwise(F.array_join(items, ", "))
