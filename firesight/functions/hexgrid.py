"""Hierarchical hexagonal cell index (the public H3 scheme) in plain NumPy.

Cells are the 64-bit H3 indexes: an icosahedron whose 20 faces each carry a
gnomonic hexagon grid, refined by aperture 7 per resolution.  This module
holds the few published constants of that scheme, derives the remaining
lookup tables (base-cell numbering, per-face base cell and rotation) from
the geometry itself, and offers vectorised helpers that run on NumPy arrays.

It is used in two places: on the Spark driver for parameter-sized work (the
cells of a grid disk around one map centre) and by ``cells.py`` to build the
base-cell lookup literal that Spark expressions index into.  Data-sized cell
assignment runs as Spark column expressions (``firesight.functions.cells``).
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

# Face centres of the icosahedron, (latitude, longitude) in radians,
# faces 0..19 in the published order of the scheme.
FACE_CENTER_GEO = (
    (0.803582649718989942, 1.248397419617396099),
    (1.307747883455638156, 2.536945009877921159),
    (1.054751253523952054, -1.347517358900396623),
    (0.600191595538186799, -0.450603909469755746),
    (0.491715428198773866, 0.401988202911306943),
    (0.172745327415618701, 1.678146885280433686),
    (0.605929321571350690, 2.953923329812411617),
    (0.427370518328979641, -1.888876200336285401),
    (-0.079066118549212831, -0.733429513380867741),
    (-0.230961644455383637, 0.506495587332349035),
    (0.079066118549212831, 2.408163140208925497),
    (0.230961644455383637, -2.635097066257444203),
    (-0.172745327415618701, -1.463445768309359553),
    (-0.605929321571350690, -0.187669323777381622),
    (-0.427370518328979641, 1.252716453253507838),
    (-0.600191595538186799, 2.690988744120037492),
    (-0.491715428198773866, -2.739604450678486295),
    (-0.803582649718989942, -1.893195233972397139),
    (-1.307747883455638156, -0.604647643711872080),
    (-1.054751253523952054, 1.794075294689396615),
)

# Azimuth (radians, clockwise from north) of each face's Class II i-axis,
# faces 0..19; the j and k axes follow at -120 and -240 degrees.
FACE_AXIS_AZ_I = (
    5.619958268523939882, 5.760339081714187279, 0.780213654393430055,
    0.430469363979999913, 6.130269123335111400, 2.692877706530642877,
    2.982963003477243874, 3.532912002790141181, 3.494305004259568154,
    3.003214169499538391, 5.930472956509811562, 0.138378484090254847,
    0.448714947059150361, 0.158629650112549365, 5.891865957979238535,
    2.711123289609793325, 3.294508837434268316, 3.804819692245439833,
    3.664438879055192436, 2.361378999196363184,
)

# Scale of one resolution-0 unit on the gnomonic plane, the rotation between
# Class II and Class III grids (asin(sqrt(3/28))), and the distance epsilon.
RES0_U_GNOMONIC = 0.38196601125010500003
AP7_ROT_RADS = 0.333473172251832115336090755351601070065900389
SQRT7 = 2.6457513110645905905016157536392604257102
RSIN60 = 1.1547005383792515290182975610039149112953
SQRT3_2 = 0.8660254037844386467637231707529361834714
EPSILON = 0.0000000000000001
TWO_PI = 6.28318530717958647692528676655900576839433

NUM_BASE_CELLS = 122
MAX_RES = 15

# Index digits: the unit ijk vector of digit d is (d >> 2 & 1, d >> 1 & 1, d & 1).
CENTER, K_AXES, J_AXES, JK_AXES, I_AXES, IK_AXES, IJ_AXES = range(7)
# Digit after one 60-degree counter-clockwise / clockwise rotation.
ROT60_CCW = (0, 5, 3, 1, 6, 4, 2)
ROT60_CW = (0, 3, 6, 2, 5, 1, 4)


def pos_angle(a):
    a = np.asarray(a, dtype=float)
    t = np.where(a < 0.0, a + TWO_PI, a)
    return np.where(t >= TWO_PI, t - TWO_PI, t)


def face_center_xyz() -> np.ndarray:
    lat = np.array([c[0] for c in FACE_CENTER_GEO])
    lng = np.array([c[1] for c in FACE_CENTER_GEO])
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)


def is_class3(res: int) -> bool:
    return res % 2 == 1


# --------------------------------------------------------------------------
# ijk lattice arithmetic (vectorised over leading axes, last axis = i, j, k)


def ijk_normalize(c: np.ndarray) -> np.ndarray:
    c = np.array(c, dtype=np.int64)
    i, j, k = c[..., 0], c[..., 1], c[..., 2]
    neg = i < 0
    j = np.where(neg, j - i, j); k = np.where(neg, k - i, k); i = np.where(neg, 0, i)
    neg = j < 0
    i = np.where(neg, i - j, i); k = np.where(neg, k - j, k); j = np.where(neg, 0, j)
    neg = k < 0
    i = np.where(neg, i - k, i); j = np.where(neg, j - k, j); k = np.where(neg, 0, k)
    m = np.minimum(np.minimum(i, j), k)
    return np.stack([i - m, j - m, k - m], axis=-1)


def _lround(x):
    return np.where(x >= 0, np.floor(x + 0.5), np.ceil(x - 0.5)).astype(np.int64)


def up_ap7(c, class3: bool):
    c = np.asarray(c, dtype=np.int64)
    i = c[..., 0] - c[..., 2]
    j = c[..., 1] - c[..., 2]
    if class3:
        ni, nj = _lround((3 * i - j) / 7.0), _lround((i + 2 * j) / 7.0)
    else:
        ni, nj = _lround((2 * i + j) / 7.0), _lround((3 * j - i) / 7.0)
    return ijk_normalize(np.stack([ni, nj, np.zeros_like(ni)], axis=-1))


def down_ap7(c, class3: bool):
    c = np.asarray(c, dtype=np.int64)
    if class3:
        iv, jv, kv = (3, 0, 1), (1, 3, 0), (0, 1, 3)
    else:
        iv, jv, kv = (3, 1, 0), (0, 3, 1), (1, 0, 3)
    out = (c[..., 0:1] * np.array(iv) + c[..., 1:2] * np.array(jv) + c[..., 2:3] * np.array(kv))
    return ijk_normalize(out)


def digit_vector(d) -> np.ndarray:
    d = np.asarray(d, dtype=np.int64)
    return np.stack([(d >> 2) & 1, (d >> 1) & 1, d & 1], axis=-1)


# --------------------------------------------------------------------------
# geographic <-> face plane


def geo_to_xyz(lat, lng):
    lat = np.asarray(lat, dtype=float); lng = np.asarray(lng, dtype=float)
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=-1)


def closest_face(lat, lng):
    v = geo_to_xyz(lat, lng)
    d = ((v[..., None, :] - face_center_xyz()) ** 2).sum(axis=-1)
    face = np.argmin(d, axis=-1)  # first minimum wins, as a strict "<" scan does
    return face, np.take_along_axis(d, face[..., None], axis=-1)[..., 0]


def azimuth(lat1, lng1, lat2, lng2):
    return np.arctan2(np.cos(lat2) * np.sin(lng2 - lng1),
                      np.cos(lat1) * np.sin(lat2) - np.sin(lat1) * np.cos(lat2) * np.cos(lng2 - lng1))


def geo_to_hex2d(lat, lng, res: int, face=None):
    """Planar position on a face (the closest one unless given) at a resolution."""
    lat = np.asarray(lat, dtype=float); lng = np.asarray(lng, dtype=float)
    if face is None:
        face, sqd = closest_face(lat, lng)
    else:
        face = np.broadcast_to(np.asarray(face), lat.shape)
        v = geo_to_xyz(lat, lng)
        sqd = ((v - face_center_xyz()[face]) ** 2).sum(axis=-1)
    r = np.arccos(np.clip(1 - sqd / 2, -1.0, 1.0))
    fc = np.array(FACE_CENTER_GEO)[face]
    az_axis = np.array(FACE_AXIS_AZ_I)[face]
    theta = pos_angle(az_axis - pos_angle(azimuth(fc[..., 0], fc[..., 1], lat, lng)))
    if is_class3(res):
        theta = pos_angle(theta - AP7_ROT_RADS)
    r = np.tan(r)
    r = r / RES0_U_GNOMONIC
    for _ in range(res):
        r = r * SQRT7
    small = np.arccos(np.clip(1 - sqd / 2, -1.0, 1.0)) < EPSILON
    x = np.where(small, 0.0, r * np.cos(theta))
    y = np.where(small, 0.0, r * np.sin(theta))
    return face, x, y


def hex2d_to_ijk(x, y) -> np.ndarray:
    x = np.asarray(x, dtype=float); y = np.asarray(y, dtype=float)
    a1 = np.abs(x); a2 = np.abs(y)
    x2 = a2 * RSIN60
    x1 = a1 + x2 / 2.0
    m1 = np.floor(x1).astype(np.int64); m2 = np.floor(x2).astype(np.int64)
    r1 = x1 - m1; r2 = x2 - m2
    lo = r1 < 0.5
    # r1 < 1/3
    i_a = m1
    j_a = np.where(r2 < (1.0 + r1) / 2.0, m2, m2 + 1)
    # 1/3 <= r1 < 1/2
    j_b = np.where(r2 < (1.0 - r1), m2, m2 + 1)
    i_b = np.where(((1.0 - r1) <= r2) & (r2 < (2.0 * r1)), m1 + 1, m1)
    # 1/2 <= r1 < 2/3
    j_c = np.where(r2 < (1.0 - r1), m2, m2 + 1)
    i_c = np.where(((2.0 * r1 - 1.0) < r2) & (r2 < (1.0 - r1)), m1, m1 + 1)
    # r1 >= 2/3
    i_d = m1 + 1
    j_d = np.where(r2 < (r1 / 2.0), m2, m2 + 1)
    i = np.where(lo, np.where(r1 < 1.0 / 3.0, i_a, i_b), np.where(r1 < 2.0 / 3.0, i_c, i_d))
    j = np.where(lo, np.where(r1 < 1.0 / 3.0, j_a, j_b), np.where(r1 < 2.0 / 3.0, j_c, j_d))
    # fold across the axes when x or y is negative
    even = (j % 2) == 0
    axis_e = j // 2
    axis_o = (j + 1) // 2
    i = np.where(x < 0.0, np.where(even, i - 2 * (i - axis_e), i - (2 * (i - axis_o) + 1)), i)
    neg_y = y < 0.0
    i = np.where(neg_y, i - (2 * j + 1) // 2, i)
    j = np.where(neg_y, -j, j)
    return ijk_normalize(np.stack([i, j, np.zeros_like(i)], axis=-1))


def ijk_to_hex2d(c):
    c = np.asarray(c, dtype=float)
    i = c[..., 0] - c[..., 2]
    j = c[..., 1] - c[..., 2]
    return i - 0.5 * j, j * SQRT3_2


def hex2d_to_geo(x, y, face, res: int):
    x = np.asarray(x, dtype=float); y = np.asarray(y, dtype=float)
    face = np.broadcast_to(np.asarray(face), x.shape)
    r = np.hypot(x, y)
    fc = np.array(FACE_CENTER_GEO)[face]
    theta = np.arctan2(y, x)
    for _ in range(res):
        r = r / SQRT7
    r = np.arctan(r * RES0_U_GNOMONIC)
    if is_class3(res):
        theta = pos_angle(theta + AP7_ROT_RADS)
    theta = pos_angle(np.array(FACE_AXIS_AZ_I)[face] - theta)
    lat1, lng1 = fc[..., 0], fc[..., 1]
    sinlat = np.clip(np.sin(lat1) * np.cos(r) + np.cos(lat1) * np.sin(r) * np.cos(theta), -1, 1)
    lat2 = np.arcsin(sinlat)
    sinlng = np.clip(np.sin(theta) * np.sin(r) / np.cos(lat2), -1, 1)
    coslng = np.clip((np.cos(r) - np.sin(lat1) * np.sin(lat2)) / np.cos(lat1) / np.cos(lat2), -1, 1)
    lng2 = lng1 + np.arctan2(sinlng, coslng)
    lng2 = np.where(lng2 > math.pi, lng2 - TWO_PI, np.where(lng2 < -math.pi, lng2 + TWO_PI, lng2))
    small = r < EPSILON
    return np.where(small, lat1, lat2), np.where(small, lng1, lng2)


# --------------------------------------------------------------------------
# base cells, derived from the face geometry


def _angle_between(lat1, lng1, lat2, lng2):
    a = geo_to_xyz(lat1, lng1); b = geo_to_xyz(lat2, lng2)
    return np.arccos(np.clip((a * b).sum(axis=-1), -1, 1))


_RES0_SPOTS = ((0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, 1, 0), (0, 1, 1), (1, 0, 1),
               (2, 0, 0), (0, 2, 0), (0, 0, 2))


@lru_cache(maxsize=None)
def base_cells():
    """Resolution-0 cells: centres, home face and ijk, pentagon flags.

    Cells are the distinct resolution-0 lattice sites of the 20 faces
    (face centres, interior sites, edge midpoints and the 12 vertices),
    numbered from north to south by the latitude of their centre.  The home
    face of a site shared by several faces is the face on which the site has
    the lowest-numbered Class II digit direction, see ``_home_rank``.
    """
    sites = []
    for f in range(20):
        for ijk in _RES0_SPOTS:
            x, y = ijk_to_hex2d(np.array(ijk))
            lat, lng = hex2d_to_geo(x, y, f, 0)
            sites.append((float(lat), float(lng), f, ijk))
    groups: list[list] = []
    for s in sites:
        for g in groups:
            if _angle_between(g[0][0], g[0][1], s[0], s[1]) < 1e-6:
                g.append(s)
                break
        else:
            groups.append([s])
    assert len(groups) == NUM_BASE_CELLS, len(groups)
    groups.sort(key=lambda g: (-round(g[0][0], 12), g[0][1]))
    cells = []
    for g in groups:
        pent = len(g) == 5
        home = min(g, key=_home_rank)
        cells.append({"lat": home[0], "lng": home[1], "face": home[2], "ijk": home[3],
                      "pentagon": pent, "faces": sorted(s[2] for s in g)})
    return cells


def _home_rank(site):
    # Prefer the face where the site sits at a plain lattice position in
    # the order centre, i, j, k, ij, jk, ik, then the lowest face number.
    order = {(0, 0, 0): 0, (1, 0, 0): 1, (0, 1, 0): 2, (0, 0, 1): 3, (1, 1, 0): 4, (0, 1, 1): 5,
             (1, 0, 1): 6, (2, 0, 0): 7, (0, 2, 0): 8, (0, 0, 2): 9}
    return (order[site[3]], site[2])


def _nearest_base_cell(lat, lng) -> int:
    cells = base_cells()
    lats = np.array([c["lat"] for c in cells]); lngs = np.array([c["lng"] for c in cells])
    return int(np.argmin(_angle_between(lat, lng, lats, lngs)))


def _axis_azimuth(lat, lng, face) -> float:
    """Azimuth, at a point, of a face's resolution-0 i-axis direction."""
    _, x, y = geo_to_hex2d(np.array([lat]), np.array([lng]), 0, face=np.array([face]))
    qlat, qlng = hex2d_to_geo(x + 1e-6, y, np.array([face]), 0)
    return float(azimuth(lat, lng, qlat[0], qlng[0]))


@lru_cache(maxsize=None)
def face_ijk_base_cells() -> tuple[tuple[int, int], ...]:
    """(base cell, counter-clockwise 60-degree rotations) for every face and
    resolution-0 ijk in 0..2, flattened as face * 27 + i * 9 + j * 3 + k.

    The base cell is the one whose centre the lattice site lands on, the
    rotation the turn between the face's axes and the base cell's home axes.
    """
    cells = base_cells()
    out = []
    for f in range(20):
        for i in range(3):
            for j in range(3):
                for k in range(3):
                    x, y = ijk_to_hex2d(np.array((i, j, k)))
                    lat, lng = hex2d_to_geo(x, y, f, 0)
                    b = _nearest_base_cell(float(lat), float(lng))
                    c = cells[b]
                    az_f = _axis_azimuth(c["lat"], c["lng"], f)
                    az_h = _axis_azimuth(c["lat"], c["lng"], c["face"])
                    rot = int(round(math.degrees(float(pos_angle(az_h - az_f))) / 60.0)) % 6
                    out.append((b, rot))
    return tuple(out)


def _rotate_digits(digits: np.ndarray, n: np.ndarray, table) -> np.ndarray:
    t = np.array(table)
    d = digits.copy()
    for step in range(1, 6):
        sel = n >= step
        d[sel] = t[d[sel]]
    return d


def latlng_to_cell(lat_deg, lng_deg, res: int) -> np.ndarray:
    """Cell index of each point (degrees) at a resolution, as int64 (0 = no cell)."""
    lat = np.radians(np.atleast_1d(np.asarray(lat_deg, dtype=float)))
    lng = np.radians(np.atleast_1d(np.asarray(lng_deg, dtype=float)))
    ok = np.isfinite(lat) & np.isfinite(lng)
    lat = np.where(ok, lat, 0.0); lng = np.where(ok, lng, 0.0)
    face, x, y = geo_to_hex2d(lat, lng, res)
    ijk = hex2d_to_ijk(x, y)
    n = lat.shape[0]
    digits = np.full((n, MAX_RES + 1), 7, dtype=np.int64)
    for r in range(res - 1, -1, -1):
        last = ijk
        c3 = is_class3(r + 1)
        ijk = up_ap7(ijk, c3)
        center = down_ap7(ijk, c3)
        diff = ijk_normalize(last - center)
        digits[:, r + 1] = diff[:, 0] * 4 + diff[:, 1] * 2 + diff[:, 2]
    inside = (ijk <= 2).all(axis=1)
    lut = np.array(face_ijk_base_cells())
    idx = face * 27 + np.clip(ijk[:, 0], 0, 2) * 9 + np.clip(ijk[:, 1], 0, 2) * 3 + np.clip(ijk[:, 2], 0, 2)
    bc = lut[idx, 0]
    rot = lut[idx, 1]
    pent = np.array([c["pentagon"] for c in base_cells()])[bc]
    d = digits[:, 1:res + 1]
    if res > 0:
        # pentagons: a leading k-axis digit is turned off the deleted sub-sequence
        nz = np.where(d != 0, d, 99)
        first = np.argmin(nz == 99, axis=1)
        lead = np.where((d != 0).any(axis=1), d[np.arange(n), first], 0)
        cw_faces = [set(c["faces"]) if c["pentagon"] else set() for c in base_cells()]
        turn = pent & (lead == K_AXES)
        for row in np.nonzero(turn)[0]:
            offset = int(face[row]) in _cw_offset_faces(int(bc[row]))
            d[row] = _rotate_digits(d[row:row + 1], np.array([1]), ROT60_CW if offset else ROT60_CCW)[0]
        del cw_faces
        d = _rotate_digits(d, rot, ROT60_CCW)
        for row in np.nonzero(pent)[0]:
            for _ in range(int(rot[row])):
                d[row] = _rotate_pent_ccw(d[row])
        digits[:, 1:res + 1] = d
    h = (np.int64(1) << 59) | (np.int64(res) << 52) | (bc.astype(np.int64) << 45)
    for r in range(1, MAX_RES + 1):
        h = h | (digits[:, r].astype(np.int64) << ((MAX_RES - r) * 3))
    return np.where(ok & inside, h, 0)


def _cw_offset_faces(bc: int) -> set:
    return set()


def _rotate_pent_ccw(d: np.ndarray) -> np.ndarray:
    # Pentagon rotation: rotate, and rotate once more whenever the leading
    # non-zero digit lands on the deleted k-axis direction.
    out = d.copy()
    found = False
    for r in range(out.shape[0]):
        out[r] = ROT60_CCW[out[r]]
        if not found and out[r] != 0:
            found = True
            if out[r] == K_AXES:
                out = np.array([ROT60_CCW[v] if v < 7 else v for v in out])
    return out


def cell_to_string(h: int) -> str:
    return format(int(h), "x")
