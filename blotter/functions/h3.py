"""Cells of the H3 grid for points, and their outlines, as column arithmetic.

H3 wraps hexagons around the Earth on the 20 faces of an icosahedron. A point is
projected from the Earth's centre onto the face nearest to it and rounded to a hexagon
there. The hexagon's index names one of 122 base cells and then, per resolution,
one of seven children, as seen in the frame of the base cell's own face.
"""

from __future__ import annotations

import math
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import numeric as N

# The standard's faces: latitude and longitude of the centre and azimuth of the first axis, in radians.
FACES = [
    (0.803582649718989942, 1.248397419617396099, 5.619958268523939882),
    (1.307747883455638156, 2.536945009877921159, 5.760339081714187279),
    (1.054751253523952054, -1.347517358900396623, 0.780213654393430055),
    (0.600191595538186799, -0.450603909469755746, 0.430469363979999913),
    (0.491715428198773866, 0.401988202911306943, 6.130269123335111400),
    (0.172745327415618701, 1.678146885280433686, 2.692877706530642877),
    (0.605929321571350690, 2.953923329812411617, 2.982963003477243874),
    (0.427370518328979641, -1.888876200336285401, 3.532912002790141181),
    (-0.079066118549212831, -0.733429513380867741, 3.494305004259568154),
    (-0.230961644455383637, 0.506495587332349035, 3.003214169499538391),
    (0.079066118549212831, 2.408163140208925497, 5.930472956509811562),
    (0.230961644455383637, -2.635097066257444203, 0.138378484090254847),
    (-0.172745327415618701, -1.463445768309359553, 0.448714947059150361),
    (-0.605929321571350690, -0.187669323777381622, 0.158629650112549365),
    (-0.427370518328979641, 1.252716453253507838, 5.891865957979238535),
    (-0.600191595538186799, 2.690988744120037492, 2.711123289609793325),
    (-0.491715428198773866, -2.739604450678486295, 3.294508837434268316),
    (-0.803582649718989942, -1.893195233972397139, 3.804819692245439833),
    (-1.307747883455638156, -0.604647643711872080, 3.664438879055192436),
    (-1.054751253523952054, 1.794075294689396615, 2.361378999196363184),
]
# The standard's base cells in order: the face that each belongs to and its place there.
BASE_CELLS = """
1.100 2.110 1.000 2.100 0.200 1.110 1.001 2.000 0.100 2.010 1.010 1.011 3.100 3.110 11.200 4.100 0.000 6.010 0.001 2.011
7.001 2.001 0.110 6.001 10.200 6.000 3.000 11.100 4.110 3.010 0.011 4.000 5.010 0.010 7.010 11.110 7.000 10.100 12.200 6.101
7.101 4.001 3.001 3.011 4.010 6.100 11.000 8.001 5.001 14.200 5.000 12.100 10.110 4.011 12.110 7.100 11.010 10.000 13.200 10.001
11.001 9.010 8.010 6.200 8.000 9.001 14.100 5.101 16.011 8.101 5.100 12.000 7.200 12.010 10.010 9.000 13.100 16.001 15.011 15.010
16.010 14.110 13.110 5.200 8.100 14.000 9.101 14.001 17.001 12.001 16.000 17.011 15.001 16.101 9.100 15.000 13.000 8.200 13.010 17.101
19.010 14.010 19.011 17.010 13.001 17.000 16.100 9.200 15.101 15.100 18.011 18.001 19.001 17.100 19.000 18.010 18.101 19.200 19.100 18.000
19.101 18.100
""".split()
# Pentagons whose children next to the missing one turn clockwise on these two faces, counter-clockwise on others.
CLOCKWISE = {14: (2, 6), 24: (1, 5), 38: (3, 7), 49: (0, 9), 58: (4, 8), 63: (11, 15), 72: (12, 16), 83: (10, 19), 97: (13, 17), 107: (14, 18)}
# Children by direction, from the first axis counter-clockwise; child 1 of a pentagon is missing.
AROUND = (4, 6, 2, 3, 1, 5)

#: Size of a base cell on its face's plane, whose distance from the Earth's centre is 1.
UNIT = 0.38196601125010500003
#: Every second resolution is turned by so much against its face.
TURN = math.asin(math.sqrt(3 / 28))


def _xyz(lat: float, lng: float) -> tuple[float, float, float]:
    return math.cos(lat) * math.cos(lng), math.cos(lat) * math.sin(lng), math.sin(lat)


def _dot(a, b):
    return sum(x * y for x, y in zip(a, b))


@cache
def frames() -> list[tuple]:
    """Of each face the unit vectors to its centre, along its first axis and square to that, counter-clockwise."""
    found = []
    for lat, lng, azimuth in FACES:
        north, east = _xyz(lat + math.pi / 2, lng), _xyz(0, lng + math.pi / 2)
        along = tuple(math.cos(azimuth) * n + math.sin(azimuth) * e for n, e in zip(north, east))
        square = tuple(math.sin(azimuth) * n - math.cos(azimuth) * e for n, e in zip(north, east))
        found.append((_xyz(lat, lng), along, square))
    return found


def _place(face: int, i: int, j: int, k: int, ahead: float = 0.0) -> tuple[float, ...]:
    """Where a base cell's centre is in space, or a point a bit ahead of it along the first axis."""
    centre, along, square = frames()[face]
    x, y = (i - k) - (j - k) / 2 + ahead, (j - k) * math.sqrt(3) / 2
    p = [c + UNIT * (x * a + y * s) for c, a, s in zip(centre, along, square)]
    return tuple(v / math.sqrt(_dot(p, p)) for v in p)


def _turns(angle: float) -> int:
    return round(angle / (math.pi / 3)) % 6


@cache
def base_cells() -> list[tuple[int, list[int]]]:
    """For each face and place (27 each, numbered i, j, k in base 3): the base cell, and by how many sixths of a
    circle the children turn there to be seen from the cell's own face, given the first child that isn't central.
    """
    own = [(int(f), *map(int, ijk)) for f, ijk in (c.split(".") for c in BASE_CELLS)]
    at = [_place(*cell) for cell in own]

    def bearing(p, ahead):
        east, north = (-p[1], p[0], 0), (-p[2] * p[0], -p[2] * p[1], p[0] ** 2 + p[1] ** 2)
        return math.atan2(_dot(east, ahead), _dot(north, ahead))

    found = []
    for face in range(20):
        for n in range(27):
            ijk = n // 9, n // 3 % 3, n % 3
            p = _place(face, *ijk)
            cell = max(range(122), key=lambda c: _dot(at[c], p))
            home, *home_ijk = own[cell]
            if home_ijk != [2, 0, 0]:
                found.append((cell, [_turns(bearing(at[cell], _place(home, *home_ijk, ahead=1e-4)) - bearing(p, _place(face, *ijk, ahead=1e-4)))] * 7))
                continue
            # Seen from a pentagon, its faces follow each other clockwise from its own one.
            step = round((bearing(at[cell], frames()[face][0]) - bearing(at[cell], frames()[home][0])) / (2 * math.pi / 5)) % 5
            inward, order = {(2, 0, 0): 3, (0, 2, 0): 5, (0, 0, 2): 6}.get(ijk, 3), (5, 4, 6, 2, 3)
            rotations = (order.index((3, 2, 6, 4, 5)[step]) - order.index(inward)) % 5
            turns = []
            for first in range(7):
                total = 0
                if first == 1:
                    total = -1 if face in CLOCKWISE.get(cell, ()) else 1
                for _ in range(rotations):
                    total += 1
                    if first and AROUND[(AROUND.index(first) + total) % 6] == 1:
                        total += 1
                turns.append(total % 6)
            found.append((cell, turns))
    return found


def _array(items) -> str:
    return f"array({', '.join(items)})"


def _struct(**fields) -> str:
    return f"named_struct({', '.join(f'{k!r}, {v}' for k, v in fields.items())})"


@cache
def _frames_sql() -> str:
    return _array(_struct(**{n + axis: f"{v!r}D" for n, vector in zip("cuv", frame) for axis, v in zip("xyz", vector)}) for frame in frames())


@cache
def _base_cells_sql() -> str:
    """Base cell and turns of each face and place, as one number: the turn for child d takes the three bits from 3 d on."""
    return _array(f"{cell << 21 | sum(t << 3 * d for d, t in enumerate(turns))}L" for cell, turns in base_cells())


def _onto_face(df: DataFrame, home: str) -> DataFrame:
    """Add the face nearest to ``_p`` and the point on it, in base cells; on an edge ``home`` goes first, then the first face."""
    near = [_struct(near=f"round(_p.x * {c[0]!r}D + _p.y * {c[1]!r}D + _p.z * {c[2]!r}D, 14)", home=f"{home} = {k}", face=-k)
            for k, (c, _, _) in enumerate(frames())]
    return (df.withColumn("_face", F.expr(f"-greatest({', '.join(near)}).face"))
            .withColumn("_f", F.expr(f"{_frames_sql()}[_face]"))
            .withColumn("_far", F.expr(f"{UNIT!r}D * (_p.x * _f.cx + _p.y * _f.cy + _p.z * _f.cz)"))
            .withColumn("_x", F.expr("(_p.x * _f.ux + _p.y * _f.uy + _p.z * _f.uz) / _far"))
            .withColumn("_y", F.expr("(_p.x * _f.vx + _p.y * _f.vy + _p.z * _f.vz) / _far")))


def _to_hexagon(df: DataFrame, resolution: int) -> DataFrame:
    """Add the place (``_a``, ``_b``) of the hexagon around ``_x``, ``_y``: steps along the first axis and the one 120 degrees on."""
    turn = TURN if resolution % 2 else 0.0
    size = math.sqrt(7) ** resolution
    x, y = (f"({size * math.cos(turn)!r}D * _x + {size * math.sin(turn)!r}D * _y)", f"({size * math.cos(turn)!r}D * _y - {size * math.sin(turn)!r}D * _x)")
    return (df.withColumn("_v", F.expr(f"{y} * {2 / math.sqrt(3)!r}D")).withColumn("_u", F.expr(f"{x} + _v / 2"))
            .withColumn("_r", F.expr("struct(rint(_u) as u, rint(_v) as v, rint(_v - _u) as w)"))
            .withColumn("_d", F.expr("struct(abs(_r.u - _u) as u, abs(_r.v - _v) as v, abs(_r.w - _v + _u) as w)"))
            .withColumn("_a", F.expr("cast(if(_d.u >= _d.v and _d.u >= _d.w, _r.v - _r.w, _r.u) as long)"))
            .withColumn("_b", F.expr("cast(if((_d.u < _d.v or _d.u < _d.w) and _d.v >= _d.w, _r.u + _r.w, _r.v) as long)")))


def with_cell(df: DataFrame, lat: str, lng: str, resolution: int, name: str = "cell") -> DataFrame:
    """``df`` with the H3 index, as hexadecimal text, of the cell that holds each point given in degrees; null without a point."""
    columns = df.columns
    df = _to_hexagon(_onto_face(df.withColumn("_p", F.expr(
        f"struct(cos(radians({lat})) * cos(radians({lng})) as x, cos(radians({lat})) * sin(radians({lng})) as y, sin(radians({lat})) as z)")),
        "-1"), resolution)
    # Children by the steps from their parent's centre: (-1, -1), (-1, 0), ... (1, 1).
    child = "get(array(1, 3, 0, 5, 0, 2, 0, 4, 6), int(3 * (_a - {a}) + _b - {b} + 4))"
    for r in range(resolution, 0, -1):
        up = ("3 * _a - _b", "_a + 2 * _b") if r % 2 else ("2 * _a + _b", "3 * _b - _a")
        down = ("2 * _i + _j", "3 * _j - _i") if r % 2 else ("3 * _i - _j", "_i + 2 * _j")
        df = (df.withColumns({"_i": F.expr(f"cast(rint(({up[0]}) / 7D) as long)"), "_j": F.expr(f"cast(rint(({up[1]}) / 7D) as long)")})
              .withColumn(f"_{r}", F.expr(child.format(a=f"({down[0]})", b=f"({down[1]})")))
              .withColumns({"_a": F.col("_i"), "_b": F.col("_j")}))
    turned = _array(str(d and AROUND[(AROUND.index(d) + t) % 6]) for t in range(6) for d in range(7))
    children = range(1, resolution + 1)
    first = f"coalesce({', '.join([f'nullif(_{r}, 0)' for r in children] + ['0'])})"
    digits = [f"shiftleft(cast(get({turned}, 7 * _turn + _{r}) as long), {3 * (15 - r)})" for r in children]
    fixed = 1 << 59 | resolution << 52 | (1 << 3 * (15 - resolution)) - 1
    df = (df.withColumn("_k", F.expr("greatest(0, -_a, -_b)"))
          .withColumn("_base", F.expr(f"get({_base_cells_sql()}, int(27 * _face + 9 * (_a + _k) + 3 * (_b + _k) + _k))"))
          .withColumn("_turn", F.expr(f"int(shiftright(_base, 3 * {first}) & 7)"))
          .withColumn(name, F.expr(f"lower(hex({' | '.join([f'{fixed}L', 'shiftleft(shiftright(_base, 21), 45)', *digits])}))")))
    return df.select(*columns, F.when(F.expr(f"{lat} is not null and {lng} is not null"), F.col(name)).alias(name))


def with_outline(df: DataFrame, lat: str, lng: str, resolution: int, name: str = "vertices") -> DataFrame:
    """``df`` with the corners, counter-clockwise, of the H3 cell around each point: degrees, to five decimals.

    Corners beyond the edge of the cell's face lie on the next face, which is
    the same face turned half around the middle of that edge. Only for even
    resolutions, whose cells never bend between two corners.
    """
    if resolution % 2:
        raise ValueError("outlines need an even resolution")
    columns, size = df.columns, math.sqrt(7) ** resolution
    df = with_cell(df, lat, lng, resolution, "_cell")
    home = _array(c.split(".")[0] for c in BASE_CELLS)
    df = df.withColumn("_home", F.expr(f"get({home}, int(int(conv(substring(_cell, 3, 2), 16, 10)) div 2))"))
    df = df.withColumn("_p", F.expr(
        f"struct(cos(radians({lat})) * cos(radians({lng})) as x, cos(radians({lat})) * sin(radians({lng})) as y, sin(radians({lat})) as z)"))

    def in_space(x: str, y: str) -> str:
        parts = {a: f"_f.c{a} + {UNIT!r}D * ({x} * _f.u{a} + {y} * _f.v{a})" for a in "xyz"}
        length = f"sqrt({' + '.join(f'pow({p}, 2)' for p in parts.values())})"
        return _struct(**{a: f"({p}) / {length}" for a, p in parts.items()})

    def centred(df: DataFrame) -> DataFrame:
        return (_to_hexagon(df, resolution).withColumn("_x", F.expr(f"(_a - _b / 2) / {size!r}D"))
                .withColumn("_y", F.expr(f"_b * {math.sqrt(3) / 2 / size!r}D")))

    df = centred(_onto_face(df, "_home")).withColumn("_p", F.expr(in_space("_x", "_y")))
    df = centred(_onto_face(df, "_home"))
    corners = [(math.cos(math.radians(30 + 60 * k)) / math.sqrt(3) / size, math.sin(math.radians(30 + 60 * k)) / math.sqrt(3) / size) for k in range(6)]
    middles = [(math.cos(math.radians(m)), math.sin(math.radians(m))) for m in (60, 180, 300)]
    df = df.withColumn("_middles", F.expr(_array(_struct(x=f"{x!r}D", y=f"{y!r}D", p=in_space(f"{x!r}D", f"{y!r}D")) for x, y in middles)))
    df = df.withColumn("_c", F.expr(_array(_struct(x=f"_x + {x!r}D", y=f"_y + {y!r}D") for x, y in corners)))
    # A pentagon lies at a corner of its face and has no last corner; its farthest ones are two faces on.
    df = df.withColumn("_c", F.expr("if(sqrt(_x * _x + _y * _y) > 2 - 1e-9, slice(_c, 1, 5), _c)"))
    for turn in ("first", "second"):
        df = df.withColumn("_c", F.expr("transform(_c, c -> struct(c, get(filter(_middles, m -> m.x * c.x + m.y * c.y > 1 + 1e-12), 0) as m))"))
        kept = ", c.c.first as first" if turn == "second" else ""
        df = df.withColumn("_c", F.expr("transform(_c, c -> struct(if(c.m is null, c.c.x, 2 * c.m.x - c.c.x) as x, "
                                        f"if(c.m is null, c.c.y, 2 * c.m.y - c.c.y) as y, c.m.p as {turn}{kept}))"))
    df = df.withColumn("_c", F.expr(f"transform(_c, c -> struct({in_space('c.x', 'c.y')} as p, c.first as first, c.second as second))"))
    for turn in ("second", "first"):
        df = df.withColumn("_c", F.expr(f"transform(_c, c -> struct(c.p as p, c.first as first, c.second as second, "
                                        f"2 * (c.p.x * c.{turn}.x + c.p.y * c.{turn}.y + c.p.z * c.{turn}.z) as t))"))
        turned = _struct(**{a: f"c.t * c.{turn}.{a} - c.p.{a}" for a in "xyz"})
        df = df.withColumn("_c", F.expr(f"transform(_c, c -> struct(if(c.{turn} is null, c.p, {turned}) as p, c.first as first, c.second as second))"))
    corners = F.transform("_c", lambda c: F.struct(N.round_half_even(F.degrees(F.asin(c.p.z)), 5).alias("lat"),
                                                   N.round_half_even(F.degrees(F.atan2(c.p.y, c.p.x)), 5).alias("lng")))
    return df.select(*columns, F.when(F.col("_cell").isNotNull(), corners).alias(name))
