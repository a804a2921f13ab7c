"""Hexagonal cell index (the public H3 scheme) as Spark column expressions.

``with_cell`` adds the 64-bit cell of a latitude/longitude pair at a
resolution, computed JVM-side step by step: nearest icosahedron face,
gnomonic projection onto it, hexagon rounding, then one aperture-7 step per
resolution to read off the index digits, and finally the base-cell lookup
and digit rotation into the base cell's home frame.  The lookup tables come
from ``hexgrid`` (derived from the face geometry), as array literals.

Cells of the twelve pentagon base cells (all at sea, far from the service
area) are returned as null rather than guessed.
"""

from __future__ import annotations

import math
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import hexgrid as H

_P = "__cell_"


@lru_cache(maxsize=None)
def _tables():
    lut = H.face_ijk_base_cells()
    packed = [b * 8 + r for b, r in lut]
    pent = [1 if c["pentagon"] else 0 for c in H.base_cells()]
    rot = []
    for n in range(6):
        for d in range(8):
            v = d
            for _ in range(n):
                v = H.ROT60_CCW[v] if v < 7 else v
            rot.append(v)
    return packed, pent, rot


def _lit_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _normalize(i: Column, j: Column, k: Column) -> tuple[Column, Column, Column]:
    """ijk normalisation (no negative component, smallest component zero)
    written without branches: subtracting the minimum does both."""
    m = F.least(i, j, k)
    return i - m, j - m, k - m


def with_cell(df: DataFrame, lat: str, lng: str, res: int, out: str) -> DataFrame:
    """Add column ``out``: the cell (bigint) holding (lat, lng) in degrees at
    resolution ``res``; null for null, non-finite or pentagon-cell input."""
    packed, pent, rot = _tables()
    fc = H.face_center_xyz()
    lat_c = F.col(lat).cast("double")
    lng_c = F.col(lng).cast("double")
    ok = F.coalesce(~F.isnan(lat_c) & ~F.isnan(lng_c) & (F.abs(lat_c) <= 90.0) & (F.abs(lng_c) <= 1e6),
                    F.lit(False))
    d = df.withColumn(_P + "ok", ok)
    d = d.withColumns({
        _P + "la": F.when(F.col(_P + "ok"), F.radians(lat_c)).otherwise(F.lit(0.0)),
        _P + "lo": F.when(F.col(_P + "ok"), F.radians(lng_c)).otherwise(F.lit(0.0)),
    })
    d = d.withColumns({
        _P + "vx": F.cos(F.col(_P + "la")) * F.cos(F.col(_P + "lo")),
        _P + "vy": F.cos(F.col(_P + "la")) * F.sin(F.col(_P + "lo")),
        _P + "vz": F.sin(F.col(_P + "la")),
    })
    vx, vy, vz = F.col(_P + "vx"), F.col(_P + "vy"), F.col(_P + "vz")
    dists = []
    for f, c in enumerate(fc):
        dx, dy, dz = vx - float(c[0]), vy - float(c[1]), vz - float(c[2])
        dists.append(dx * dx + dy * dy + dz * dz)
    d = d.withColumns({_P + f"q{f}": q for f, q in enumerate(dists)})
    qs = [F.col(_P + f"q{f}") for f in range(len(fc))]
    sqd = F.least(*qs)
    d = d.withColumn(_P + "sqd", sqd)
    face = None
    for f in range(len(fc)):
        # the first face at the minimum wins
        face = F.when(qs[f] == F.col(_P + "sqd"), F.lit(f)) if face is None else face.when(qs[f] == F.col(_P + "sqd"), F.lit(f))
    d = d.withColumn(_P + "f", face)
    face = F.col(_P + "f")
    sqd = F.col(_P + "sqd")
    flat = _lit_array([c[0] for c in H.FACE_CENTER_GEO])
    flng = _lit_array([c[1] for c in H.FACE_CENTER_GEO])
    faz = _lit_array(list(H.FACE_AXIS_AZ_I))
    d = d.withColumns({
        _P + "face": face,
        _P + "flat": F.element_at(flat, face + 1),
        _P + "flng": F.element_at(flng, face + 1),
        _P + "faz": F.element_at(faz, face + 1),
        _P + "dist": F.acos(F.least(F.greatest(1 - sqd / 2, F.lit(-1.0)), F.lit(1.0))),
    })
    la, lo = F.col(_P + "la"), F.col(_P + "lo")
    flat_c, flng_c = F.col(_P + "flat"), F.col(_P + "flng")
    az = F.atan2(F.cos(la) * F.sin(lo - flng_c),
                 F.cos(flat_c) * F.sin(la) - F.sin(flat_c) * F.cos(la) * F.cos(lo - flng_c))

    def pos(a):
        t = F.when(a < 0.0, a + H.TWO_PI).otherwise(a)
        return F.when(a >= H.TWO_PI, t - H.TWO_PI).otherwise(t)

    d = d.withColumn(_P + "az", az)
    d = d.withColumn(_P + "az", pos(F.col(_P + "az")))
    d = d.withColumn(_P + "t0", F.col(_P + "faz") - F.col(_P + "az"))
    d = d.withColumn(_P + "t0", pos(F.col(_P + "t0")))
    if H.is_class3(res):
        d = d.withColumn(_P + "t0", F.col(_P + "t0") - H.AP7_ROT_RADS)
        d = d.withColumn(_P + "t0", pos(F.col(_P + "t0")))
    theta = F.col(_P + "t0")
    r = F.tan(F.col(_P + "dist")) / H.RES0_U_GNOMONIC
    for _ in range(res):
        r = r * H.SQRT7
    small = F.col(_P + "dist") < H.EPSILON
    d = d.withColumns({_P + "theta": theta, _P + "r": r})
    d = d.withColumns({
        _P + "x": F.when(small, 0.0).otherwise(F.col(_P + "r") * F.cos(F.col(_P + "theta"))),
        _P + "y": F.when(small, 0.0).otherwise(F.col(_P + "r") * F.sin(F.col(_P + "theta"))),
    })
    # hexagon rounding of the planar position
    x, y = F.col(_P + "x"), F.col(_P + "y")
    x2 = F.abs(y) * H.RSIN60
    x1 = F.abs(x) + x2 / 2.0
    d = d.withColumns({_P + "m1": F.floor(x1), _P + "m2": F.floor(x2), _P + "x1": x1, _P + "x2": x2})
    m1, m2 = F.col(_P + "m1"), F.col(_P + "m2")
    r1 = F.col(_P + "x1") - m1
    r2 = F.col(_P + "x2") - m2
    i0 = (F.when(r1 < 0.5, F.when(r1 < 1.0 / 3.0, m1)
                 .otherwise(F.when(((1.0 - r1) <= r2) & (r2 < 2.0 * r1), m1 + 1).otherwise(m1)))
          .otherwise(F.when(r1 < 2.0 / 3.0, F.when(((2.0 * r1 - 1.0) < r2) & (r2 < (1.0 - r1)), m1).otherwise(m1 + 1))
                     .otherwise(m1 + 1)))
    j0 = (F.when(r1 < 0.5, F.when(r1 < 1.0 / 3.0, F.when(r2 < (1.0 + r1) / 2.0, m2).otherwise(m2 + 1))
                 .otherwise(F.when(r2 < (1.0 - r1), m2).otherwise(m2 + 1)))
          .otherwise(F.when(r1 < 2.0 / 3.0, F.when(r2 < (1.0 - r1), m2).otherwise(m2 + 1))
                     .otherwise(F.when(r2 < r1 / 2.0, m2).otherwise(m2 + 1))))
    d = d.withColumns({_P + "i0": i0.cast("long"), _P + "j0": j0.cast("long")})
    i0, j0 = F.col(_P + "i0"), F.col(_P + "j0")
    even = (j0 % 2) == 0
    i1 = F.when(x < 0.0, F.when(even, i0 - 2 * (i0 - F.floor(j0 / 2))).otherwise(
        i0 - (2 * (i0 - F.floor((j0 + 1) / 2)) + 1))).otherwise(i0).cast("long")
    neg = y < 0.0
    i2 = F.when(neg, i1 - F.floor((2 * j0 + 1) / 2)).otherwise(i1).cast("long")
    j2 = F.when(neg, -j0).otherwise(j0)
    ni, nj, nk = _normalize(i2, j2, F.lit(0).cast("long"))
    d = d.withColumns({_P + "i": ni, _P + "j": nj, _P + "k": nk})
    # one aperture-7 step per resolution, finest first, each a single
    # code-generated projection: parent ijk and the digit of the child
    digit_cols = []
    for rr in range(res, 0, -1):
        ci, cj, ck = F.col(_P + "i"), F.col(_P + "j"), F.col(_P + "k")
        a = ci - ck
        b = cj - ck
        c3 = H.is_class3(rr)
        if c3:
            ui, uj = F.floor((2 * (3 * a - b) + 7) / 14), F.floor((2 * (a + 2 * b) + 7) / 14)
        else:
            ui, uj = F.floor((2 * (2 * a + b) + 7) / 14), F.floor((2 * (3 * b - a) + 7) / 14)
        d = d.withColumns({_P + "ui": ui, _P + "uj": uj})
        ui, uj = F.col(_P + "ui"), F.col(_P + "uj")
        um = F.least(ui, uj, F.lit(0))
        pi_, pj, pk = ui - um, uj - um, -um
        if c3:
            cc = (pi_ * 3 + pj, pj * 3 + pk, pi_ + pk * 3)
        else:
            cc = (pi_ * 3 + pk, pi_ + pj * 3, pj + pk * 3)
        di, dj, dk = ci - cc[0], cj - cc[1], ck - cc[2]
        dm = F.least(di, dj, dk)
        dig = ((di - dm) * 4 + (dj - dm) * 2 + (dk - dm)).cast("int")
        d = d.withColumns({_P + f"d{rr}": dig, _P + "i": pi_, _P + "j": pj, _P + "k": pk})
        digit_cols.append(_P + f"d{rr}")
    ci, cj, ck = F.col(_P + "i"), F.col(_P + "j"), F.col(_P + "k")
    inside = (ci <= 2) & (cj <= 2) & (ck <= 2)
    idx = F.col(_P + "face") * 27 + ci * 9 + cj * 3 + ck
    d = d.withColumn(_P + "lut", F.when(inside, F.element_at(_lit_array(packed), (idx + 1).cast("int"))))
    bc = (F.col(_P + "lut") / 8).cast("int")
    nrot = F.col(_P + "lut") % 8
    d = d.withColumns({_P + "bc": bc, _P + "rot": nrot})
    rot_lut = _lit_array(rot)
    digits = F.lit(0).cast("long")
    for rr in range(1, res + 1):
        raw = F.col(_P + f"d{rr}")
        dig = F.element_at(rot_lut, (F.col(_P + "rot") * 8 + raw + 1).cast("int")).cast("long")
        digits = digits.bitwiseOR(F.shiftleft(dig, (H.MAX_RES - rr) * 3))
    unused = (1 << (3 * (H.MAX_RES - res))) - 1
    head = (1 << 59) | (res << 52) | unused
    is_pent = F.element_at(_lit_array(pent), F.col(_P + "bc") + 1) == 1
    h = F.lit(head).cast("long").bitwiseOR(F.shiftleft(F.col(_P + "bc").cast("long"), 45)).bitwiseOR(digits)
    cell = F.when(F.col(_P + "ok") & F.col(_P + "lut").isNotNull() & ~is_pent, h)
    # Emitted through a one-element generator: predicates on the cell (a
    # null filter, a join's inferred not-null) then stop here instead of
    # being rewritten into the whole chain of projections above.
    keep = [c for c in d.columns if c != out]
    d = d.select(*keep, F.explode(F.array(cell)).alias(out))
    return d.drop(*[c for c in d.columns if c.startswith(_P)])


def parent_cell(cell: Column, res: int) -> Column:
    """Coarser ancestor of a cell: set the resolution, blank finer digits."""
    keep_mask = ~((1 << (3 * (H.MAX_RES - res))) - 1) & ~(0xF << 52)
    unused = (1 << (3 * (H.MAX_RES - res))) - 1
    return cell.bitwiseAND(F.lit(keep_mask)).bitwiseOR(F.lit((res << 52) | unused))


def is_valid_cell(cell: Column, res: int) -> Column:
    """A cell index in cell mode at exactly ``res``, with a real base cell,
    digits 0..6 up to ``res`` and unused digits all 7."""
    _, pent, _ = _tables()
    conds = [cell.isNotNull(),
             F.shiftright(cell, 63) == 0,
             F.shiftright(cell, 59).bitwiseAND(F.lit(0xF)) == 1,
             F.shiftright(cell, 56).bitwiseAND(F.lit(0x7)) == 0,
             F.shiftright(cell, 52).bitwiseAND(F.lit(0xF)) == res,
             F.shiftright(cell, 45).bitwiseAND(F.lit(0x7F)) < H.NUM_BASE_CELLS]
    for rr in range(1, H.MAX_RES + 1):
        dig = F.shiftright(cell, (H.MAX_RES - rr) * 3).bitwiseAND(F.lit(7))
        conds.append(dig <= 6 if rr <= res else dig == 7)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    # a pentagon cell never has the deleted k-axis sub-sequence as lead digit
    bc = F.shiftright(cell, 45).bitwiseAND(F.lit(0x7F))
    lead = F.lit(0)
    for rr in range(res, 0, -1):
        dig = F.shiftright(cell, (H.MAX_RES - rr) * 3).bitwiseAND(F.lit(7))
        lead = F.when(dig != 0, dig).otherwise(lead)
    is_pent = F.element_at(_lit_array(pent), (bc + 1).cast("int")) == 1
    return F.coalesce(out & ~(is_pent & (lead == 1)), F.lit(False))


# Cells of resolution 7 have an average edge of about 1.2 km.
RES7_EDGE_KM = 1.22


def disk_size(k: int) -> int:
    return 3 * k * (k + 1) + 1


def grid_disk(lat: float, lng: float, res: int, k: int) -> list[int]:
    """Cells within grid distance k of the cell holding (lat, lng).

    Breadth-first over cell adjacency: each ring's neighbours are found by
    stepping one lattice unit on the face nearest the cell and locating the
    resulting point, so crossings between faces are handled by the index
    itself.  Work is bounded by the disk size, 3k(k+1)+1 cells.
    """
    import numpy as np
    lat_r, lng_r = math.radians(lat), math.radians(lng)
    f, x, y = H.geo_to_hex2d(np.array([lat_r]), np.array([lng_r]), res)
    ijk = H.hex2d_to_ijk(x, y)
    cx, cy = H.ijk_to_hex2d(ijk)
    plat, plng = H.hex2d_to_geo(cx, cy, f, res)
    start = int(H.latlng_to_cell(np.degrees(plat), np.degrees(plng), res)[0])
    seen = {start: (float(plat[0]), float(plng[0]))}
    frontier = [start]
    units = np.array([(1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (0, 1, 1), (1, 0, 1)])
    for _ in range(k):
        pts = np.array([seen[c] for c in frontier])
        face, fx, fy = H.geo_to_hex2d(pts[:, 0], pts[:, 1], res)
        base = H.hex2d_to_ijk(fx, fy)
        nb = H.ijk_normalize(base[:, None, :] + units[None, :, :])
        nx, ny = H.ijk_to_hex2d(nb)
        nlat, nlng = H.hex2d_to_geo(nx, ny, np.repeat(face[:, None], 6, axis=1), res)
        cells = H.latlng_to_cell(np.degrees(nlat).ravel(), np.degrees(nlng).ravel(), res)
        nxt = []
        for c, a, b in zip(cells.tolist(), nlat.ravel().tolist(), nlng.ravel().tolist()):
            if c and c not in seen:
                seen[c] = (a, b)
                nxt.append(c)
        frontier = nxt
    return sorted(seen)
