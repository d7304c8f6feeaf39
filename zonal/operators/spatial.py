"""Spatial joins expressed as grid equi-joins that Catalyst can plan.

Spark has no spatial index, so zones are cut into a regular grid: every zone
gets one row per grid cell its bounding box covers. A point computes its own
cell with ``floor(x / cell)``, which turns "which zone contains this point" into
an equi-join on ``(cx, cy)`` followed by an exact test on the few candidate
zones of that cell. The zone side depends only on the zones (20 districts,
about a thousand blocks), never on the fact table, so it is broadcast after its
size has been measured; above the limit Spark shuffles both sides on the cell
and adaptive execution splits hot cells.

Point in polygon (strict): the point must not lie on any edge or vertex, and a
ray towards +x must cross the rings an odd number of times (holes included).
Each cell row only keeps the edges that can meet such a ray from inside the
cell: those overlapping the cell's y range and reaching its x range or beyond.
The crossing test uses orientation signs, with no division.

Intersection (closed shapes share a point): candidate pairs meet in every cell
both bounding boxes cover, so a pair is kept only in the cell holding the
lower-left corner of the overlap of the two boxes. Two shapes intersect when an
edge of one touches an edge of the other, when a vertex of a line or polygon
lies inside the zone, or when a zone vertex lies inside a polygon.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.session import materialize

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_EDGE_DDL = "struct<x1:double,y1:double,x2:double,y2:double>"
_EDGE_BYTES = 40
_ROW_BYTES = 64


def edges_of(geometry: Column) -> Column:
    """All segments of all rings or paths of a geometry, as ``struct<x1,y1,x2,y2>``."""

    def ring_edges(ring: Column) -> Column:
        n = F.size(ring)
        return F.zip_with(
            F.slice(ring, 1, n - 1),
            F.slice(ring, 2, n - 1),
            lambda a, b: F.named_struct(
                F.lit("x1"), a["x"], F.lit("y1"), a["y"], F.lit("x2"), b["x"], F.lit("y2"), b["y"]
            ),
        )

    return F.flatten(F.transform(geometry["parts"], lambda part: F.flatten(F.transform(part, ring_edges))))


def vertices_of(geometry: Column) -> Column:
    return F.flatten(F.flatten(geometry["parts"]))


def _bbox(geometry: Column) -> dict[str, Column]:
    vs = vertices_of(geometry)
    return {
        "xmin": F.array_min(F.transform(vs, lambda v: v["x"])),
        "xmax": F.array_max(F.transform(vs, lambda v: v["x"])),
        "ymin": F.array_min(F.transform(vs, lambda v: v["y"])),
        "ymax": F.array_max(F.transform(vs, lambda v: v["y"])),
    }


def _orient(x1: Column, y1: Column, x2: Column, y2: Column, px: Column, py: Column) -> Column:
    """Twice the signed area of (p1, p2, p): > 0 when p is left of p1 -> p2."""
    return (x2 - x1) * (py - y1) - (y2 - y1) * (px - x1)


def on_boundary(edges: Column, px: Column, py: Column) -> Column:
    """True when the point lies on one of the segments."""
    return F.exists(
        edges,
        lambda e: (_orient(e["x1"], e["y1"], e["x2"], e["y2"], px, py) == 0)
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"])),
    )


def crossings(edges: Column, px: Column, py: Column) -> Column:
    """Number of edges crossed by the ray from the point towards +x."""

    def crosses(e: Column) -> Column:
        straddles = (e["y1"] > py) != (e["y2"] > py)
        o = _orient(e["x1"], e["y1"], e["x2"], e["y2"], px, py)
        return straddles & ((e["y2"] > e["y1"]) == (o > 0)) & (o != 0)

    return F.size(F.filter(edges, crosses))


def strictly_inside(edges: Column, px: Column, py: Column) -> Column:
    """Point strictly inside the polygon whose ring edges are given (holes count as outside)."""
    return (F.pmod(crossings(edges, px, py), F.lit(2)) == 1) & ~on_boundary(edges, px, py)


def segments_touch(a: Column, b: Column) -> Column:
    """Closed segments ``a`` and ``b`` share at least one point."""
    o1 = F.signum(_orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x1"], b["y1"]))
    o2 = F.signum(_orient(a["x1"], a["y1"], a["x2"], a["y2"], b["x2"], b["y2"]))
    o3 = F.signum(_orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x1"], a["y1"]))
    o4 = F.signum(_orient(b["x1"], b["y1"], b["x2"], b["y2"], a["x2"], a["y2"]))
    boxes = (
        (F.least(a["x1"], a["x2"]) <= F.greatest(b["x1"], b["x2"]))
        & (F.least(b["x1"], b["x2"]) <= F.greatest(a["x1"], a["x2"]))
        & (F.least(a["y1"], a["y2"]) <= F.greatest(b["y1"], b["y2"]))
        & (F.least(b["y1"], b["y2"]) <= F.greatest(a["y1"], a["y2"]))
    )
    collinear = (o1 == 0) & (o2 == 0)
    return (o1 * o2 <= 0) & (o3 * o4 <= 0) & (~collinear | boxes)


@dataclass
class ZoneGrid:
    """Zones laid on a grid, ready for point and intersection joins.

    ``zones`` needs a key column and a polygon geometry column. ``cell`` is the
    grid step in the zones' units; by default the median zone extent divided
    by ``cells_per_zone``, so a point meets a handful of candidate zones and
    most points fall in cells wholly inside one zone, which need no edge test.
    """

    zones: DataFrame
    key: str
    geometry: str = "geometry"
    cell: float | None = None
    broadcast_limit: int = BROADCAST_LIMIT_BYTES
    cells_per_zone: int = 8

    def __post_init__(self) -> None:
        g = F.col(self.geometry)
        b = _bbox(g)
        # the zones are small and fixed: store their edges once, then measure and grid them
        self._shapes = materialize(
            self.zones.where(g.isNotNull()).select(
                F.col(self.key).alias("_z_key"),
                edges_of(g).alias("_z_edges"),
                vertices_of(g)[0].alias("_z_first"),
                b["xmin"].alias("_z_xmin"), b["xmax"].alias("_z_xmax"),
                b["ymin"].alias("_z_ymin"), b["ymax"].alias("_z_ymax"),
            )
        )
        if self.cell is None:
            extent = F.greatest(F.col("_z_xmax") - F.col("_z_xmin"), F.col("_z_ymax") - F.col("_z_ymin"))
            median_extent = self._shapes.agg(F.percentile_approx(extent, 0.5)).first()[0]
            self.cell = (median_extent / self.cells_per_zone) if median_extent else 1.0
        self._point_cells = self._sized(materialize(self._build_point_cells()), "_z_cell_edges")
        self._targets_table = None

    @property
    def _probe_targets(self) -> DataFrame:
        """Zone side of the intersection join, tagged by test and keyed by grid cell.

        ``seg`` rows hold the zone edges whose bounding box meets the cell,
        ``vtx`` rows the edges needed for the point test (as for points), and
        ``area`` rows the zone's first vertex in the cell that holds it.
        """
        if self._targets_table is None:
            c = self.cell
            eps = c * 1e-6
            kept = F.filter(
                "_z_edges",
                lambda e: (F.greatest(e["y1"], e["y2"]) >= F.col("_z_cy") * F.lit(c) - F.lit(eps))
                & (F.least(e["y1"], e["y2"]) <= (F.col("_z_cy") + 1) * F.lit(c) + F.lit(eps))
                & (F.greatest(e["x1"], e["x2"]) >= F.col("_z_cx") * F.lit(c) - F.lit(eps))
                & (F.least(e["x1"], e["x2"]) <= (F.col("_z_cx") + 1) * F.lit(c) + F.lit(eps)),
            )
            none = F.lit(None).cast("double")
            seg = self._cells(self._shapes).select(
                F.lit("seg").alias("_z_kind"), "_z_key", "_z_cx", "_z_cy", kept.alias("_z_edges"),
                "_z_xmin", "_z_xmax", "_z_ymin", "_z_ymax", none.alias("_z_vx"), none.alias("_z_vy"),
                F.lit(False).alias("_z_full"),
            ).where(F.size("_z_edges") > 0)
            vtx = self._point_cells.select(
                F.lit("vtx").alias("_z_kind"), "_z_key", "_z_cx", "_z_cy", F.col("_z_cell_edges").alias("_z_edges"),
                "_z_xmin", "_z_xmax", "_z_ymin", "_z_ymax", none.alias("_z_vx"), none.alias("_z_vy"), "_z_full",
            )
            v = F.col("_z_first")
            area = self._shapes.select(
                F.lit("area").alias("_z_kind"), "_z_key",
                F.floor(v["x"] / F.lit(c)).alias("_z_cx"), F.floor(v["y"] / F.lit(c)).alias("_z_cy"),
                F.lit(None).cast(f"array<{_EDGE_DDL}>").alias("_z_edges"),
                "_z_xmin", "_z_xmax", "_z_ymin", "_z_ymax", v["x"].alias("_z_vx"), v["y"].alias("_z_vy"),
                F.lit(False).alias("_z_full"),
            )
            table = seg.unionByName(vtx).unionByName(area)
            self._targets_table = self._sized(materialize(table), "_z_edges")
        return self._targets_table

    def _cells(self, shapes: DataFrame) -> DataFrame:
        c = F.lit(self.cell)
        return shapes.withColumn(
            "_z_cx", F.explode(F.sequence(F.floor(F.col("_z_xmin") / c), F.floor(F.col("_z_xmax") / c)))
        ).withColumn("_z_cy", F.explode(F.sequence(F.floor(F.col("_z_ymin") / c), F.floor(F.col("_z_ymax") / c))))

    def _build_point_cells(self) -> DataFrame:
        c = self.cell
        eps = c * 1e-6
        x0, y0 = F.col("_z_cx") * F.lit(c), F.col("_z_cy") * F.lit(c)
        x1, y1 = (F.col("_z_cx") + 1) * F.lit(c), (F.col("_z_cy") + 1) * F.lit(c)
        kept = F.filter(
            "_z_edges",
            lambda e: (F.greatest(e["y1"], e["y2"]) >= y0 - F.lit(eps))
            & (F.least(e["y1"], e["y2"]) <= y1 + F.lit(eps))
            & (F.greatest(e["x1"], e["x2"]) >= x0 - F.lit(eps)),
        )
        # edges whose bounding box meets the cell: with none, the cell is wholly inside or outside
        crossing = F.exists(
            "_z_edges",
            lambda e: (F.greatest(e["y1"], e["y2"]) >= y0 - F.lit(eps))
            & (F.least(e["y1"], e["y2"]) <= y1 + F.lit(eps))
            & (F.greatest(e["x1"], e["x2"]) >= x0 - F.lit(eps))
            & (F.least(e["x1"], e["x2"]) <= x1 + F.lit(eps)),
        )
        cells = self._cells(self._shapes).select(
            "_z_key", "_z_cx", "_z_cy", "_z_xmin", "_z_xmax", "_z_ymin", "_z_ymax", kept.alias("_z_cell_edges"),
            crossing.alias("_z_crossed"),
            ((x0 + x1) / 2).alias("_z_mx"), ((y0 + y1) / 2).alias("_z_my"),
        ).where(F.size("_z_cell_edges") > 0)
        # a cell without such edges lies outside the zone entirely; a cell that no edge meets and whose
        # centre is inside lies wholly inside, and then no other zone can hold any of its points
        cells = cells.withColumn(
            "_z_full",
            ~F.col("_z_crossed") & strictly_inside(F.col("_z_cell_edges"), F.col("_z_mx"), F.col("_z_my")),
        )
        owned = cells.groupBy(F.col("_z_cx").alias("_o_cx"), F.col("_z_cy").alias("_o_cy")).agg(
            F.max(F.col("_z_full").cast("int")).alias("_o_full")
        )
        return (
            cells.join(owned, (F.col("_z_cx") == F.col("_o_cx")) & (F.col("_z_cy") == F.col("_o_cy")))
            .where(F.col("_z_full") | (F.col("_o_full") == 0))
            .drop("_o_cx", "_o_cy", "_o_full", "_z_crossed", "_z_mx", "_z_my")
        )

    def _sized(self, cells: DataFrame, edges: str) -> DataFrame:
        """Broadcast the cell table when its measured size is under the limit."""
        rows, n_edges = cells.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size(edges)), F.lit(0))).first()
        estimate = rows * _ROW_BYTES + n_edges * _EDGE_BYTES
        return F.broadcast(cells) if estimate <= self.broadcast_limit else cells

    # -- joins ------------------------------------------------------------------------------
    def locate_points(
        self, points: DataFrame, x: Column | str, y: Column | str, zone_col: str, how: str = "left"
    ) -> DataFrame:
        """Tag each point with the zone that strictly contains it.

        ``how='left'`` keeps unmatched points with a NULL zone, ``'inner'`` drops
        them. A point inside one zone matches exactly one row, because zones do
        not overlap and boundary points match none.
        """
        xc = F.col(x) if isinstance(x, str) else x
        yc = F.col(y) if isinstance(y, str) else y
        c = F.lit(self.cell)
        cols = points.columns
        p = points.withColumn("_p_x", xc.cast("double")).withColumn("_p_y", yc.cast("double"))
        p = p.withColumn("_p_cx", F.floor(F.col("_p_x") / c)).withColumn("_p_cy", F.floor(F.col("_p_y") / c))
        z = self._point_cells
        px, py = F.col("_p_x"), F.col("_p_y")
        exact = (
            (px > F.col("_z_xmin")) & (px < F.col("_z_xmax"))
            & (py > F.col("_z_ymin")) & (py < F.col("_z_ymax"))
            & strictly_inside(F.col("_z_cell_edges"), px, py)
        )
        # points in a cell wholly inside a zone need no edge test
        cond = (F.col("_p_cx") == F.col("_z_cx")) & (F.col("_p_cy") == F.col("_z_cy")) & (F.col("_z_full") | exact)
        return p.join(z, cond, how).select(*[F.col(c_) for c_ in cols], F.col("_z_key").alias(zone_col))

    def intersecting_pairs(self, features: DataFrame, fid: str, geometry: str, zone_col: str) -> DataFrame:
        """``(fid, zone)`` for every feature and zone whose closed shapes share a point.

        A line or polygon meets a zone exactly when one of three cheap tests holds:

        * ``seg``: one of its segments touches a zone edge - each segment meets
          only the zone edges that pass through the grid cells it crosses;
        * ``vtx``: the first vertex of one of its parts lies strictly inside the
          zone - with no boundary contact a part is wholly inside or outside;
        * ``area`` (polygons only): the zone's first vertex lies strictly inside
          the feature, the zone being wholly enclosed.

        The feature table is read once: every feature is turned into tagged
        probe rows, one per (test, grid cell), and all probes meet the tagged
        zone table in a single equi-join on ``(test, cx, cy)``.
        """
        c = F.lit(self.cell)
        g = F.col(geometry)
        first_x, last_x, first_y, last_y = self._probe_targets.agg(
            F.min("_z_cx"), F.max("_z_cx"), F.min("_z_cy"), F.max("_z_cy")).first()

        def cells(lo: Column, hi: Column, first: int | None, last: int | None) -> Column:
            """Cells from lo to hi, of those only the ones between the zones' first and last."""
            a, b = F.greatest(F.floor(lo / c), F.lit(first or 0)), F.least(F.floor(hi / c), F.lit(last or 0))
            return F.when(a <= b, F.sequence(a, b)).otherwise(F.array().cast("array<bigint>"))

        def cells_x(lo: Column, hi: Column) -> Column:
            return cells(lo, hi, first_x, last_x)

        def cells_y(lo: Column, hi: Column) -> Column:
            return cells(lo, hi, first_y, last_y)

        edges = edges_of(g)
        b = _bbox(g)
        seg_probes = F.transform(
            edges,
            lambda e: F.named_struct(
                F.lit("kind"), F.lit("seg"), F.lit("seg"), e,
                F.lit("xs"), cells_x(F.least(e["x1"], e["x2"]), F.greatest(e["x1"], e["x2"])),
                F.lit("ys"), cells_y(F.least(e["y1"], e["y2"]), F.greatest(e["y1"], e["y2"])),
                F.lit("vx"), F.lit(None).cast("double"), F.lit("vy"), F.lit(None).cast("double"),
                F.lit("edges"), F.lit(None).cast(f"array<{_EDGE_DDL}>"),
            ),
        )
        vtx_probes = F.transform(
            g["parts"],
            lambda part: F.named_struct(
                F.lit("kind"), F.lit("vtx"), F.lit("seg"), F.lit(None).cast(_EDGE_DDL),
                F.lit("xs"), cells_x(part[0][0]["x"], part[0][0]["x"]),
                F.lit("ys"), cells_y(part[0][0]["y"], part[0][0]["y"]),
                F.lit("vx"), part[0][0]["x"], F.lit("vy"), part[0][0]["y"],
                F.lit("edges"), F.lit(None).cast(f"array<{_EDGE_DDL}>"),
            ),
        )
        area_probe = F.when(
            g["type"].isin("Polygon", "MultiPolygon"),
            F.array(
                F.named_struct(
                    F.lit("kind"), F.lit("area"), F.lit("seg"), F.lit(None).cast(_EDGE_DDL),
                    F.lit("xs"), cells_x(b["xmin"], b["xmax"]), F.lit("ys"), cells_y(b["ymin"], b["ymax"]),
                    F.lit("vx"), F.lit(None).cast("double"), F.lit("vy"), F.lit(None).cast("double"),
                    F.lit("edges"), edges,
                )
            ),
        ).otherwise(F.array())
        probes = (
            features.where(g.isNotNull())
            .select(
                F.col(fid).alias("_f_id"),
                F.explode(F.concat(seg_probes, vtx_probes, area_probe)).alias("_p"),
            )
            .select("_f_id", F.col("_p.edges").alias("_f_edges"), "_p.kind", "_p.seg", "_p.vx", "_p.vy",
                    F.explode("_p.xs").alias("_q_cx"), "_p.ys")
            .select("*", F.explode("ys").alias("_q_cy"))
            .drop("ys")
        )
        z = self._probe_targets
        test = (
            F.when(F.col("kind") == "seg", F.exists("_z_edges", lambda e: segments_touch(F.col("seg"), e)))
            .when(
                F.col("kind") == "vtx",
                F.col("_z_full")
                | ((F.col("vx") > F.col("_z_xmin")) & (F.col("vx") < F.col("_z_xmax"))
                   & (F.col("vy") > F.col("_z_ymin")) & (F.col("vy") < F.col("_z_ymax"))
                   & strictly_inside(F.col("_z_edges"), F.col("vx"), F.col("vy"))),
            )
            .otherwise(strictly_inside(F.col("_f_edges"), F.col("_z_vx"), F.col("_z_vy")))
        )
        hits = probes.join(
            z,
            (F.col("kind") == F.col("_z_kind")) & (F.col("_q_cx") == F.col("_z_cx")) & (F.col("_q_cy") == F.col("_z_cy"))
            & test,
        )
        return hits.select(F.col("_f_id").alias(fid), F.col("_z_key").alias(zone_col)).distinct()

    def join_intersecting(
        self, features: DataFrame, fid: str, geometry: str, zone_col: str
    ) -> DataFrame:
        """One row per (feature, zone it touches); a feature touching none keeps one NULL-zone row.

        ``fid`` must identify features uniquely.
        """
        pairs = self.intersecting_pairs(features, fid, geometry, zone_col)
        return features.join(pairs, fid, "left")

