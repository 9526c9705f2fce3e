"""Coordinates to taxi zones, as Spark joins.

* :func:`project_points` maps WGS84 longitude/latitude to the zone map's planar feet with the
  ellipsoidal Lambert conformal conic (Snyder, *Map Projections: A Working Manual*, ch. 15),
  written with built-in Column math so it stays in generated code.
* Zone polygons arrive as a vertex table. :func:`zone_edges` turns rings into edges with a
  window ``lead``; :func:`edge_tiles` files every non-horizontal edge under the coarse tile rows
  its y-span crosses, and lists, per coarse tile, the zones whose bounding box touches it.
* :func:`assign_zone_exact` equi-joins points to that tile table and runs the even-odd rule
  with higher-order functions over the tile's edge array: no per-point regrouping or shuffle
  of points. The tile table is bounded by the polygons, not by the data, and is broadcast only
  after its size is checked.
* :func:`build_tile_index` labels each fine tile (default 1000 x 1000) with the zone holding
  its centre; :func:`assign_zone_grid` then needs only a broadcast equi-join on the tile id.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripspark.session import checkpoint_root

# Lambert conformal conic parameters of the zone map (New York Long Island state plane,
# NAD83, US survey feet): GRS80 ellipsoid, standard parallels 40°40'N and 41°02'N, origin
# 40°10'N 74°W, false easting 984250 ft, false northing 0.
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
STANDARD_PARALLEL_1 = 40.0 + 40.0 / 60.0
STANDARD_PARALLEL_2 = 41.0 + 2.0 / 60.0
ORIGIN_LATITUDE = 40.0 + 10.0 / 60.0
CENTRAL_MERIDIAN = -74.0
FALSE_EASTING_FT = 984250.0
FALSE_NORTHING_FT = 0.0
US_SURVEY_FOOT_M = 0.3048006096012192

DEFAULT_INDEX_TILES = 1000
DEFAULT_SEARCH_TILES = 64
# Largest number of (tile, edge) entries the exact search broadcasts; beyond it the tile
# table is joined by a shuffle instead.
MAX_BROADCAST_EDGE_ENTRIES = 2_000_000
# Largest fine-tile index broadcast to every task (rows of two ints).
MAX_BROADCAST_INDEX_ROWS = 4_000_000


@dataclass(frozen=True)
class _Lcc:
    e: float
    n: float
    af: float
    r0: float


def _lcc_constants() -> _Lcc:
    f = 1.0 / GRS80_INV_F
    e = math.sqrt(2 * f - f * f)

    def m(p: float) -> float:
        return math.cos(p) / math.sqrt(1 - (e * math.sin(p)) ** 2)

    def t(p: float) -> float:
        return math.tan(math.pi / 4 - p / 2) / ((1 - e * math.sin(p)) / (1 + e * math.sin(p))) ** (e / 2)

    p1, p2, p0 = (math.radians(v) for v in (STANDARD_PARALLEL_1, STANDARD_PARALLEL_2, ORIGIN_LATITUDE))
    n = (math.log(m(p1)) - math.log(m(p2))) / (math.log(t(p1)) - math.log(t(p2)))
    af = GRS80_A * m(p1) / (n * t(p1) ** n)
    return _Lcc(e=e, n=n, af=af, r0=af * t(p0) ** n)


LCC = _lcc_constants()


def valid_coordinates(lon: str | Column, lat: str | Column) -> Column:
    """Both present and inside the open world ranges; never null."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    ok = lo.isNotNull() & la.isNotNull() & (lo > -180) & (lo < 180) & (la > -90) & (la < 90)
    return F.coalesce(ok, F.lit(False))


def projected_xy(lon: str | Column, lat: str | Column) -> tuple[Column, Column]:
    """(x, y) in US survey feet of a longitude/latitude pair, as two Column expressions."""
    lo = F.col(lon) if isinstance(lon, str) else lon
    la = F.col(lat) if isinstance(lat, str) else lat
    p = F.radians(la)
    es = F.lit(LCC.e) * F.sin(p)
    t = F.tan(F.lit(math.pi / 4) - p / 2) / F.pow((F.lit(1.0) - es) / (F.lit(1.0) + es), F.lit(LCC.e / 2))
    r = F.lit(LCC.af) * F.pow(t, F.lit(LCC.n))
    theta = F.lit(LCC.n) * F.radians(lo - F.lit(CENTRAL_MERIDIAN))
    x = F.lit(FALSE_EASTING_FT) + r * F.sin(theta) / F.lit(US_SURVEY_FOOT_M)
    y = F.lit(FALSE_NORTHING_FT) + (F.lit(LCC.r0) - r * F.cos(theta)) / F.lit(US_SURVEY_FOOT_M)
    return x, y


def project_points(points: DataFrame, lon: str = "longitude", lat: str = "latitude",
                   x: str = "x", y: str = "y") -> DataFrame:
    """Add planar x, y (null for an invalid point)."""
    px, py = projected_xy(lon, lat)
    ok = valid_coordinates(lon, lat)
    return points.withColumn(x, F.when(ok, px)).withColumn(y, F.when(ok, py))


# ---- polygons --------------------------------------------------------------------------------

def clean_vertices(vertices: DataFrame) -> DataFrame:
    """One row per (location_id, ring, seq); repeated vertex rows are copies."""
    return (vertices.select(F.col("location_id").cast("int"), F.col("ring").cast("int"),
                            F.col("seq").cast("int"), F.col("x").cast("double"), F.col("y").cast("double"))
            .dropDuplicates(["location_id", "ring", "seq"]))


def zone_bounding_boxes(vertices: DataFrame) -> DataFrame:
    """Per zone: ring and vertex counts and bounding box, plus the extent of all zones.

    The extent is the min and max of the per-zone boxes, taken by a window over the per-zone
    rows (one per zone), so nothing is collected to the driver.
    """
    per_zone = vertices.groupBy(F.col("location_id").cast("int").alias("location_id")).agg(
        F.countDistinct("ring").alias("rings"), F.count(F.lit(1)).alias("vertices"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("y").alias("min_y"), F.max("y").alias("max_y"))
    everything = Window.partitionBy()
    return per_zone.select("*", F.min("min_x").over(everything).alias("ext_min_x"),
                           F.max("max_x").over(everything).alias("ext_max_x"),
                           F.min("min_y").over(everything).alias("ext_min_y"),
                           F.max("max_y").over(everything).alias("ext_max_y"))


@dataclass(frozen=True)
class Extent:
    min_x: float
    max_x: float
    min_y: float
    max_y: float

    @property
    def width(self) -> float:
        return self.max_x - self.min_x

    @property
    def height(self) -> float:
        return self.max_y - self.min_y


def zone_extent(vertices: DataFrame) -> Extent:
    """The four bounds of all zones; one tiny aggregate returned to the driver."""
    row = vertices.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if row is None or row[0] is None:
        raise ValueError("no zone vertices")
    return Extent(*(float(v) for v in row))


def zone_edges(vertices: DataFrame) -> DataFrame:
    """Ring edges (location_id, x1, y1, x2, y2); each ring is closed, horizontal edges kept."""
    v = clean_vertices(vertices)
    w = Window.partitionBy("location_id", "ring").orderBy("seq")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    e = v.select(
        "location_id", "ring", "seq",
        F.col("x").alias("x1"), F.col("y").alias("y1"),
        F.coalesce(F.lead("x").over(w), F.first("x").over(whole)).alias("x2"),
        F.coalesce(F.lead("y").over(w), F.first("y").over(whole)).alias("y2"))
    return e.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def _tile_of(v: Column, lo: float, size: float, n: int, closed_top: bool) -> Column:
    idx = F.floor((v - F.lit(lo)) / F.lit(size)).cast("int")
    if closed_top:
        idx = F.when(idx == n, F.lit(n - 1)).otherwise(idx)
    return F.when((idx >= 0) & (idx < n), idx)


def edge_tiles(vertices: DataFrame, extent: Extent, tiles: int = DEFAULT_SEARCH_TILES) -> DataFrame:
    """One row per coarse tile: candidate zones and the edges needed to test points in it.

    A point in tile (i, j) can only be inside a zone whose bounding box touches the tile, and
    a horizontal ray from it only meets edges whose y-span crosses tile row j. So each row keeps
    ``cands`` (sorted zone ids) and ``edges`` (zone, x1, y1, dxdy) of those zones in that row,
    with horizontal edges dropped (a horizontal ray never crosses them).
    """
    w = extent.width / tiles
    h = extent.height / tiles
    edges = zone_edges(vertices).where(F.col("y1") != F.col("y2"))

    def row_of(v):
        return F.least(F.greatest(F.floor((v - F.lit(extent.min_y)) / F.lit(h)).cast("int"), F.lit(0)),
                       F.lit(tiles - 1))

    def col_of(v):
        return F.least(F.greatest(F.floor((v - F.lit(extent.min_x)) / F.lit(w)).cast("int"), F.lit(0)),
                       F.lit(tiles - 1))

    banded = edges.select(
        "location_id",
        F.explode(F.sequence(row_of(F.least("y1", "y2")), row_of(F.greatest("y1", "y2")))).alias("tile_y"),
        F.struct(F.col("location_id").alias("zone"), "x1", "y1", "y2",
                 ((F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1"))).alias("dxdy")).alias("edge"))
    boxes = clean_vertices(vertices).groupBy("location_id").agg(
        F.min("x").alias("bx0"), F.max("x").alias("bx1"), F.min("y").alias("by0"), F.max("y").alias("by1"))
    cand = boxes.select(
        "location_id",
        F.explode(F.sequence(col_of(F.col("bx0")), col_of(F.col("bx1")))).alias("tile_x"),
        F.sequence(row_of(F.col("by0")), row_of(F.col("by1"))).alias("rows"))
    cand = cand.select("location_id", "tile_x", F.explode("rows").alias("tile_y"))
    joined = cand.join(banded, ["location_id", "tile_y"])
    return (joined.groupBy("tile_x", "tile_y")
            .agg(F.array_sort(F.collect_set("location_id")).alias("cands"),
                 F.collect_list("edge").alias("edges"))
            .withColumn("tile_id", F.col("tile_y") * F.lit(tiles) + F.col("tile_x")))


def _containing_zone(x: Column, y: Column) -> Column:
    """Lowest candidate zone holding (x, y) by the even-odd rule over the tile's edges; -1 if none."""
    def crosses(e):
        return ((e["y1"] > y) != (e["y2"] > y)) & (x < e["x1"] + (y - e["y1"]) * e["dxdy"])

    inside = F.filter("__cands", lambda z: F.size(F.filter("__edges", lambda e: (e["zone"] == z) & crosses(e))) % 2 == 1)
    return F.coalesce(F.array_min(inside), F.lit(-1))


def _broadcast_if_bounded(tiles_df: DataFrame) -> DataFrame:
    """Broadcast the search table only when its edge entries are under the fixed cap.

    The table is built from the zone map alone (a few thousand rows). It is checkpointed into
    the session's checkpoint folder, so the size check and the join read one stored build and
    a lost executor never forces the build again.
    """
    checkpoint_root(tiles_df.sparkSession)
    tiles_df = tiles_df.checkpoint(eager=True)
    entries = tiles_df.agg(F.sum(F.size("__edges"))).first()[0] or 0
    return F.broadcast(tiles_df) if entries <= MAX_BROADCAST_EDGE_ENTRIES else tiles_df


def assign_zone_exact(points: DataFrame, vertices: DataFrame, x: str = "x", y: str = "y",
                      out: str = "location_id", tiles: int = DEFAULT_SEARCH_TILES,
                      extent: Extent | None = None, fine_tiles: int = DEFAULT_INDEX_TILES,
                      cells: DataFrame | None = None) -> DataFrame:
    """Add the lowest zone whose rings contain (x, y) an odd number of times; -1 if none.

    Points on the top or right edge of the extent are inside it (closed extent). Rows with a
    null x or y get -1. All input columns are kept.

    A point whose fine cell (``fine_tiles`` per side) no edge touches takes that cell's label:
    no edge can separate it from the cell centre, so the answer is the same. Only points in
    boundary cells run the even-odd test against the edges of their coarse search tile. Both
    side tables depend on the zone map alone and are broadcast after their sizes are checked.
    ``cells`` takes a stored :func:`cell_status` of the same map, which is otherwise built anew.
    """
    ext = extent or zone_extent(vertices)
    search = edge_tiles(vertices, ext, tiles).select(
        F.col("tile_id").alias("__search_tile"), F.col("cands").alias("__cands"), F.col("edges").alias("__edges"))
    search = _broadcast_if_bounded(search)
    tx = _tile_of(F.col(x), ext.min_x, ext.width / tiles, tiles, closed_top=True)
    ty = _tile_of(F.col(y), ext.min_y, ext.height / tiles, tiles, closed_top=True)
    keyed = points.withColumn("__tile", ty * F.lit(tiles) + tx)
    test = _containing_zone(F.col(x), F.col(y))
    if fine_tiles:
        cells = cell_status(points.sparkSession, vertices, ext, fine_tiles) if cells is None else cells
        status = cells.select(
            F.col("tile_id").alias("__cell"), F.col("location_id").alias("__cell_zone"),
            F.col("boundary").alias("__cell_boundary"))
        status = F.broadcast(status) if fine_tiles * fine_tiles <= MAX_BROADCAST_INDEX_ROWS else status
        fx = _tile_of(F.col(x), ext.min_x, ext.width / fine_tiles, fine_tiles, closed_top=True)
        fy = _tile_of(F.col(y), ext.min_y, ext.height / fine_tiles, fine_tiles, closed_top=True)
        keyed = keyed.withColumn("__fine", fy * F.lit(fine_tiles) + fx)
        keyed = keyed.join(status, keyed["__fine"] == status["__cell"], "left")
        decided = F.when(F.col("__cell").isNull(), F.lit(-1)).when(~F.col("__cell_boundary"), F.col("__cell_zone"))
    else:
        decided = F.lit(None).cast("int")
    # only points still open look for edges
    keyed = keyed.withColumn("__tile", F.when(decided.isNull(), F.col("__tile")))
    joined = keyed.join(search, keyed["__tile"] == search["__search_tile"], "left")
    zone = F.coalesce(decided, F.when(F.col("__cands").isNull(), F.lit(-1)).otherwise(test))
    return joined.withColumn(out, zone.cast("int")).drop(
        "__tile", "__search_tile", "__cands", "__edges", "__fine", "__cell", "__cell_zone", "__cell_boundary")


@dataclass(frozen=True)
class TileIndex:
    """A stored fine-tile index: sparse (tile_id, location_id) rows plus its grid."""

    path: str
    extent: Extent
    tiles: int
    cells: int = -1


def build_tile_index(spark: SparkSession, vertices: DataFrame, tiles: int = DEFAULT_INDEX_TILES) -> DataFrame:
    """Label each of tiles x tiles cells with the zone holding its centre (lowest id on ties).

    Returns (tile_id, tile_x, tile_y, location_id) for cells inside some zone; a missing cell
    means -1. This is a scanline fill: every edge is intersected with the horizontal centre
    line of each cell row it spans; per (zone, row) the sorted crossings pair up into the
    intervals where the even-odd rule puts the line inside the zone, and each interval
    expands to the cells whose centres it covers. The work grows with the number of cells and
    crossings, never with cells times edges.
    """
    ext = zone_extent(vertices)
    w = ext.width / tiles
    h = ext.height / tiles
    edges = zone_edges(vertices).where(F.col("y1") != F.col("y2"))

    # rows j whose centre line y_j = min_y + (j + 0.5) h satisfies lo <= y_j < hi (half-open span)
    def first_row(v):
        return F.greatest(F.ceil((v - F.lit(ext.min_y)) / F.lit(h) - F.lit(0.5)).cast("int"), F.lit(0))

    def last_row(v):
        return F.least((F.ceil((v - F.lit(ext.min_y)) / F.lit(h) - F.lit(0.5)) - 1).cast("int"), F.lit(tiles - 1))

    lo_y, hi_y = F.least("y1", "y2"), F.greatest("y1", "y2")
    spans = edges.select("location_id", "x1", "y1", "x2", "y2",
                         first_row(lo_y).alias("r0"), last_row(hi_y).alias("r1")).where(F.col("r0") <= F.col("r1"))
    rows = spans.select("location_id", "x1", "y1", "x2", "y2", F.explode(F.sequence("r0", "r1")).alias("tile_y"))
    yc = F.lit(ext.min_y) + (F.col("tile_y") + F.lit(0.5)) * F.lit(h)
    crossings = rows.select("location_id", "tile_y",
                            (F.col("x1") + (yc - F.col("y1")) * (F.col("x2") - F.col("x1"))
                             / (F.col("y2") - F.col("y1"))).alias("x"))
    # Partition the (few) crossings by row once: both aggregations below group by keys that
    # contain the row, so neither the per-zone pairing nor the per-cell minimum shuffles again.
    parts = max(1, min(tiles, int(spark.conf.get("spark.sql.shuffle.partitions"))))
    crossings = crossings.repartition(parts, "tile_y")
    per_row = crossings.groupBy("tile_y", "location_id").agg(F.array_sort(F.collect_list("x")).alias("xs"))
    pairs = per_row.select("location_id", "tile_y", F.explode(F.transform(
        F.sequence(F.lit(0), (F.size("xs") / 2).cast("int") - 1),
        lambda k: F.struct(F.element_at("xs", k * 2 + 1).alias("a"), F.element_at("xs", k * 2 + 2).alias("b")))
    ).alias("iv"))
    # cells i whose centre c_i = min_x + (i + 0.5) w satisfies a <= c_i < b
    first_cell = F.greatest(F.ceil((F.col("iv.a") - F.lit(ext.min_x)) / F.lit(w) - F.lit(0.5)).cast("int"), F.lit(0))
    last_cell = F.least((F.ceil((F.col("iv.b") - F.lit(ext.min_x)) / F.lit(w) - F.lit(0.5)) - 1).cast("int"),
                        F.lit(tiles - 1))
    runs = pairs.select("location_id", "tile_y", first_cell.alias("c0"), last_cell.alias("c1")).where(
        F.col("c0") <= F.col("c1"))
    cells = runs.select("location_id", "tile_y", F.explode(F.sequence("c0", "c1")).alias("tile_x"))
    return (cells.groupBy("tile_y", "tile_x").agg(F.min("location_id").alias("location_id"))
            .select((F.col("tile_y") * F.lit(tiles) + F.col("tile_x")).alias("tile_id"), "tile_x", "tile_y",
                    "location_id"))


def boundary_cells(vertices: DataFrame, extent: Extent, tiles: int = DEFAULT_INDEX_TILES) -> DataFrame:
    """Fine cells that some zone edge passes through or touches (tile_id), distinct.

    Each edge is clipped to every cell row it spans and the covered cells of that row are
    listed, widened by a hair so that rounding never leaves a crossed cell unmarked.
    """
    w = extent.width / tiles
    h = extent.height / tiles
    eps = 1e-9
    edges = zone_edges(vertices)
    lo_y, hi_y = F.least("y1", "y2"), F.greatest("y1", "y2")

    def row_of(v):
        return F.least(F.greatest(F.floor((v - F.lit(extent.min_y)) / F.lit(h)).cast("int"), F.lit(0)),
                       F.lit(tiles - 1))

    rows = edges.select("x1", "y1", "x2", "y2", F.explode(F.sequence(
        row_of(lo_y - F.lit(eps * h)), row_of(hi_y + F.lit(eps * h)))).alias("tile_y"))
    band_lo = F.lit(extent.min_y) + F.col("tile_y") * F.lit(h)
    band_hi = band_lo + F.lit(h)
    # x of the edge at the band's clipped y-limits (a horizontal edge keeps its own x-range)
    flat = F.col("y1") == F.col("y2")
    ya = F.greatest(F.least("y1", "y2"), band_lo)
    yb = F.least(F.greatest("y1", "y2"), band_hi)
    slope = F.when(flat, F.lit(0.0)).otherwise((F.col("x2") - F.col("x1")) / (F.col("y2") - F.col("y1")))
    xa = F.when(flat, F.col("x1")).otherwise(F.col("x1") + (ya - F.col("y1")) * slope)
    xb = F.when(flat, F.col("x2")).otherwise(F.col("x1") + (yb - F.col("y1")) * slope)

    def col_of(v):
        return F.least(F.greatest(F.floor((v - F.lit(extent.min_x)) / F.lit(w)).cast("int"), F.lit(0)),
                       F.lit(tiles - 1))

    spans = rows.select("tile_y", F.least(xa, xb).alias("xl"), F.greatest(xa, xb).alias("xr"))
    cells = spans.select("tile_y", F.explode(F.sequence(col_of(F.col("xl") - F.lit(eps * w)),
                                                         col_of(F.col("xr") + F.lit(eps * w)))).alias("tile_x"))
    return cells.select((F.col("tile_y") * F.lit(tiles) + F.col("tile_x")).alias("tile_id")).distinct()


def cell_status(spark: SparkSession, vertices: DataFrame, extent: Extent,
                tiles: int = DEFAULT_INDEX_TILES) -> DataFrame:
    """Per fine cell that matters: its centre's zone (-1 if none) and whether an edge touches it.

    Cells with no zone and no edge are left out (their points are outside every zone).
    """
    labels = build_tile_index(spark, vertices, tiles).select("tile_id", "location_id")
    edges = boundary_cells(vertices, extent, tiles).withColumn("boundary", F.lit(True))
    return (labels.join(edges, "tile_id", "full")
            .select("tile_id", F.coalesce("location_id", F.lit(-1)).alias("location_id"),
                    F.coalesce("boundary", F.lit(False)).alias("boundary")))


def save_tile_index(spark: SparkSession, vertices: DataFrame, path: str, tiles: int = DEFAULT_INDEX_TILES,
                    overwrite: bool = False) -> TileIndex:
    """Build and store the index as Parquet, with its grid and cell count in a one-row side table."""
    ext = zone_extent(vertices)
    mode = "overwrite" if overwrite else "errorifexists"
    build_tile_index(spark, vertices, tiles).write.mode(mode).parquet(f"{path}/cells")
    cells = spark.read.parquet(f"{path}/cells").count()
    spark.createDataFrame([(tiles, ext.min_x, ext.max_x, ext.min_y, ext.max_y, cells)],
                          "tiles int, min_x double, max_x double, min_y double, max_y double, cells bigint") \
        .coalesce(1).write.mode(mode).parquet(f"{path}/grid")
    return TileIndex(path, ext, tiles, cells)


def load_tile_index(spark: SparkSession, path: str) -> TileIndex:
    row = spark.read.parquet(f"{path}/grid").first()
    return TileIndex(path, Extent(row["min_x"], row["max_x"], row["min_y"], row["max_y"]), int(row["tiles"]),
                     int(row["cells"]))


def index_cells(spark: SparkSession, index: TileIndex) -> DataFrame:
    """The stored index cells as one relation; pass it to every lookup of a job so that all of
    them share a single broadcast."""
    return spark.read.parquet(f"{index.path}/cells").select(
        F.col("tile_id").alias("__index_tile"), F.col("location_id").alias("__index_zone"))


def assign_zone_grid(df: DataFrame, index: TileIndex, lon: str, lat: str, out: str,
                     cells: DataFrame | None = None) -> DataFrame:
    """Add the zone of the tile a lon/lat point falls in; -1 when invalid or outside.

    The extent is open at the top: a point exactly on its top or right edge is outside. The
    index (at most tiles^2 small rows, count recorded when it was saved) is broadcast. Every
    lookup given the same ``cells`` relation (see :func:`index_cells`) reuses one broadcast.
    """
    if cells is None:
        cells = index_cells(df.sparkSession, index)
    n_cells = index.cells if index.cells >= 0 else cells.count()
    side = F.broadcast(cells) if n_cells <= MAX_BROADCAST_INDEX_ROWS else cells
    x, y = projected_xy(lon, lat)
    ok = valid_coordinates(lon, lat)
    ext, n = index.extent, index.tiles
    # project once into columns: the tile key refers to x and y several times inside
    # conditional branches, where Spark would otherwise evaluate the projection repeatedly
    keyed = df.withColumn("__point_x", F.when(ok, x)).withColumn("__point_y", F.when(ok, y))
    tx = _tile_of(F.col("__point_x"), ext.min_x, ext.width / n, n, closed_top=False)
    ty = _tile_of(F.col("__point_y"), ext.min_y, ext.height / n, n, closed_top=False)
    keyed = keyed.withColumn("__point_tile", ty * F.lit(n) + tx)
    joined = keyed.join(side, keyed["__point_tile"] == side["__index_tile"], "left")
    return (joined.withColumn(out, F.coalesce(F.col("__index_zone"), F.lit(-1)).cast("int"))
            .drop("__point_x", "__point_y", "__point_tile", "__index_tile", "__index_zone"))
