"""Text expressions: title-casing, exact fixed-point formatting, name-based
UUIDs and ISO-8601 timestamps, all as built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# RFC 4122 namespace for DNS names, 6ba7b810-9dad-11d1-80b4-00c04fd430c8.
NAMESPACE_DNS_HEX = "6ba7b8109dad11d180b400c04fd430c8"


def title_case(s: Column) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the
    rest of the run; everything that is not a letter is left as it is
    (``clinic;doctors day-care 3d`` gives ``Clinic;Doctors Day-Care 3D``)."""
    tokens = F.regexp_extract_all(s, F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.when(s.isNotNull(), F.array_join(F.transform(tokens, lambda t: F.when(
        t.rlike(r"^\p{L}"), F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
    ).otherwise(t)), ""))


def fixed4(x: Column) -> Column:
    """``x`` printed with exactly four decimals, rounded from its exact binary
    value with exact halves to even, sign kept (as C's ``%.4f``).

    p = x * 10^4 is rounded once; only when p lands exactly on a half can the
    true product lie on either side, and the product's rounding error (from
    a Dekker split of x) tells which.
    """
    p = x * 10000.0
    c = x * 134217729.0
    hi = c - (c - x)
    err = (hi * 10000.0 - p) + (x - hi) * 10000.0
    frac_half = (p - F.floor(p)) == 0.5
    n = (F.when(frac_half & (err > 0), F.ceil(p))
         .when(frac_half & (err < 0), F.floor(p))
         .otherwise(F.rint(p)))
    large = F.abs(x) >= 1e30
    n = F.when(~large, n).cast("decimal(38,0)")
    neg = (x < 0) | ((x == 0) & x.cast("string").startswith("-"))
    a = F.abs(n)
    whole = F.floor(a / 10000)
    rest = a - whole * 10000
    body = F.concat(whole.cast("string"), F.lit("."), F.lpad(rest.cast("string"), 4, "0"))
    # Such values are whole numbers, beyond what a decimal column can hold.
    return F.when(large, F.format_string("%.4f", x)).otherwise(
        F.concat(F.when(neg, F.lit("-")).otherwise(F.lit("")), body))


def uuid5_dns(name: Column) -> Column:
    """Name-based UUID (version 5, SHA-1) of ``name`` in the DNS namespace."""
    h = F.sha1(F.concat(F.unhex(F.lit(NAMESPACE_DNS_HEX)), F.encode(name, "UTF-8")))
    v = F.conv(F.substring(h, 17, 1), 16, 10).cast("int")
    variant = F.lower(F.conv((F.lit(8) + (v % 4)).cast("string"), 10, 16))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4),
                       F.concat(F.lit("5"), F.substring(h, 14, 3)),
                       F.concat(variant, F.substring(h, 18, 3)), F.substring(h, 21, 12))


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text ending in Z; seconds always, and a six-digit fraction
    only when it is not zero.  The session's time zone does not matter."""
    micros = F.unix_micros(ts) % 1000000
    seconds = F.floor(F.unix_micros(ts) / 1000000)
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    rest = F.pmod(seconds, F.lit(86400))
    parts = [F.lpad(F.floor(x).cast("string"), 2, "0") for x in (rest / 3600, rest % 3600 / 60, rest % 60)]
    base = F.concat(day, F.lit("T"), F.concat_ws(":", *parts))
    return F.when(ts.isNotNull(), F.concat(base, F.when(micros != 0, F.concat(
        F.lit("."), F.lpad((F.pmod(F.unix_micros(ts), F.lit(1000000))).cast("string"), 6, "0"))).otherwise(F.lit("")), F.lit("Z")))


def read_iso_utc(s: Column) -> Column:
    """ISO-8601 text to a UTC timestamp: ``Z``, ``+00:00`` style offsets or no
    zone (taken as UTC), ``T`` or a space between date and time; null when
    the text is not a time."""
    t = F.regexp_replace(F.trim(s), " ", "T")
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}:?\d{2})?$")
    zoned = F.when(t.rlike(r"(Z|[+-]\d{2}:?\d{2})$"), t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(ok, F.try_to_timestamp(zoned, F.lit("yyyy-MM-dd'T'HH:mm[:ss][.SSSSSS][XXX][X]"))
                  .cast("timestamp"))
