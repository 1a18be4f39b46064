"""Map layers as shapefiles, read and written in parallel.

A set of files with one name holds a layer: shapes (.shp), where each starts (.shx), attributes
(.dbf), the coordinate system (.prj) and the text encoding (.cpg). Readers take ranges of records,
which the index locates, so one large layer is read by many tasks. Writers make one set for every
``records`` rows, and all sets appear together once the last task has ended.

Paths can be local ones on storage that all executors share, or URIs that pyarrow opens (hdfs, s3, gs).
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, InputPartition, WriterCommitMessage

from ..functions import geometry as G

SHAPE, CRS = "geom_wkt", "crs"
RECORDS = 50_000
POINT, LINE, POLYGON, POINTS = 1, 3, 5, 8
#: Widest text and longest column name that the attribute file can hold.
MAX_TEXT, MAX_NAME = 254, 10

_DEGREES = 'GEOGCS["{0}",DATUM["{1}",SPHEROID["{2}",6378137.0,{3}]],PRIMEM["Greenwich",0.0],UNIT["Degree",0.0174532925199433]]'
_NAD83 = _DEGREES.format("GCS_North_American_1983", "D_North_American_1983", "GRS_1980", G.GRS80_INV_F)
#: What the .prj file says for each coordinate system of the library's layers.
CRS_TEXTS = {
    G.SRID_WGS84: _DEGREES.format("GCS_WGS_1984", "D_WGS_1984", "WGS_1984", 298.257223563),
    G.SRID_NAD83: _NAD83,
    G.SRID_STATE_PLANE_FT: (
        f'PROJCS["NAD_1983_StatePlane_New_York_Long_Island_FIPS_3104_Feet",{_NAD83},PROJECTION["Lambert_Conformal_Conic"],'
        f'PARAMETER["False_Easting",{G.FALSE_EASTING_FT}],PARAMETER["False_Northing",{G.FALSE_NORTHING_FT}],'
        f'PARAMETER["Central_Meridian",{G.CENTRAL_MERIDIAN}],PARAMETER["Standard_Parallel_1",{G.STANDARD_PARALLEL_2}],'
        f'PARAMETER["Standard_Parallel_2",{G.STANDARD_PARALLEL_1}],PARAMETER["Latitude_Of_Origin",{G.ORIGIN_LATITUDE}],'
        f'UNIT["Foot_US",{G.US_SURVEY_FOOT_M}]]'),
}


def read_shapefiles(spark: SparkSession, path: str, records: int = RECORDS) -> DataFrame:
    """Attributes, ``geom_wkt`` and ``crs`` (the .prj text) of one .shp file, or of all in a folder.

    All files of a folder need the same attributes. Null shapes give null; deleted records are left out.
    """
    spark.dataSource.register(ShapefileSource)
    return spark.read.format("shapefile").option("records", records).load(path)


def write_shapefiles(df: DataFrame, path: str, srid: int, records: int = RECORDS) -> str:
    """Write rows with a ``geom_wkt`` column as a new folder of shapefiles.

    The folder must not exist yet, and doesn't exist after a failure. A file holds one kind of shape,
    so rows of several kinds go to several files. Text beyond 254 bytes is an error, as are column
    names that agree in their first ten bytes: shorten them before.
    """
    df.sparkSession.dataSource.register(ShapefileSource)
    df.write.format("shapefile").option("records", records).option("srid", srid).mode("append").save(path)
    return path


# ----------------------------------------------------------------------------- shapes

def _signed_area(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return float(x @ np.roll(y, -1) - np.roll(x, -1) @ y) / 2


def _share_inside(points: np.ndarray, ring: np.ndarray) -> float:
    """Share of the points that lie inside a ring."""
    (x, y), after = ring.T, np.roll(ring, -1, axis=0)
    px, py = points[:, :1], points[:, 1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        crossed = ((y > py) != (after[:, 1] > py)) & (px < x + (py - y) * (after[:, 0] - x) / (after[:, 1] - y))
    return float((crossed.sum(axis=1) % 2).mean())


def _text(points: np.ndarray) -> str:
    return "(" + ", ".join(f"{x!r} {y!r}" for x, y in points.tolist()) + ")"


def shape_to_wkt(content: bytes) -> str | None:
    """WKT of one shape; heights and measures are left out."""
    kind = struct.unpack_from("<i", content)[0] % 10
    if kind == 0:
        return None
    if kind == POINT:
        return "POINT " + _text(np.frombuffer(content, "<f8", 2, 4).reshape(1, 2))
    if kind == POINTS:
        count = struct.unpack_from("<i", content, 36)[0]
        return "MULTIPOINT " + _text(np.frombuffer(content, "<f8", 2 * count, 40).reshape(-1, 2))
    parts, count = struct.unpack_from("<2i", content, 36)
    starts = np.frombuffer(content, "<i4", parts, 44)
    lines = np.split(np.frombuffer(content, "<f8", 2 * count, 44 + 4 * parts).reshape(-1, 2), starts[1:])
    if kind == LINE:
        return "LINESTRING " + _text(lines[0]) if parts == 1 else f"MULTILINESTRING ({', '.join(map(_text, lines))})"
    # Outer rings run clockwise. A hole belongs to the outer ring around it.
    outer = [[line] for line in lines if _signed_area(line) <= 0] or [[line] for line in lines]
    for hole in (line for line in lines if _signed_area(line) > 0 and len(outer) < len(lines)):
        (outer[0] if len(outer) == 1 else max(outer, key=lambda rings: _share_inside(hole, rings[0]))).append(hole)
    polygons = [f"({', '.join(map(_text, rings))})" for rings in outer]
    return "POLYGON " + polygons[0] if len(polygons) == 1 else f"MULTIPOLYGON ({', '.join(polygons)})"


def wkt_to_shape(text: str | None) -> tuple[int, bytes, np.ndarray]:
    """Kind, content and points of a WKT text; null and empty ones give a null shape."""
    name = re.match(r"\s*([A-Za-z]*)", text or "")[1].upper()
    # A ring that opens with one more bracket than the ring itself needs is the first of its polygon.
    found = [(bool(before), np.array([point.strip(" ()").split()[:2] for point in ring.split(",")], float))
             for before, ring in re.findall(r"(\(*)\(([^()]+)\)", text or "")]
    if not found:
        return 0, struct.pack("<i", 0), np.empty((0, 2))
    kind = {"POINT": POINT, "MULTIPOINT": POINTS, "LINESTRING": LINE, "MULTILINESTRING": LINE, "POLYGON": POLYGON, "MULTIPOLYGON": POLYGON}.get(name)
    if kind is None:
        raise ValueError(f"shapefiles can't hold a {name}")
    lines = [line for _, line in found]
    if kind == POLYGON:
        lines = [line[::-1] if (_signed_area(line) > 0) == first else line for first, line in found]
    points = np.concatenate(lines).astype("<f8")
    if kind == POINT:
        return kind, struct.pack("<i", kind) + points.tobytes(), points
    head = struct.pack("<i4d", kind, *points.min(axis=0), *points.max(axis=0))
    if kind == POINTS:
        return kind, head + struct.pack("<i", len(points)) + points.tobytes(), points
    starts = np.cumsum([0, *map(len, lines[:-1])]).astype("<i4")
    return kind, head + struct.pack("<2i", len(lines), len(points)) + starts.tobytes() + points.tobytes(), points


# ----------------------------------------------------------------------------- reading

@dataclass
class Field:
    name: str
    code: str
    width: int
    decimals: int

    def type(self) -> T.DataType:
        if self.code in "NF":
            return T.LongType() if self.code == "N" and not self.decimals and self.width <= 20 else T.DoubleType()
        return {"D": T.DateType(), "L": T.BooleanType()}.get(self.code, T.StringType())

    def value(self, raw: bytes, encoding: str):
        text = raw.decode(encoding, "replace").rstrip("\0 ")
        if self.code in "NF":
            text = text.strip()
            return None if not text or "*" in text else int(text) if self.type() == T.LongType() else float(text)
        if self.code == "D":
            return date(int(text[:4]), int(text[4:6]), int(text[6:8])) if text.strip("0 ") else None
        return {"T": True, "Y": True, "F": False, "N": False}.get(text.upper()) if self.code == "L" else text or None


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path)


def _read(files: fs.FileSystem, path: str, start: int = 0, size: int | None = None) -> bytes:
    with files.open_input_file(path) as file:
        return file.read_at((file.size() if size is None else size), start)


def _beside(files: fs.FileSystem, shapes: str, ending: str) -> str | None:
    """Text of a small file of the same set, or null."""
    path = shapes[:-4] + ending
    return _read(files, path).decode("utf-8", "replace").strip() if files.get_file_info(path).type == fs.FileType.File else None


def _fields(files: fs.FileSystem, shapes: str) -> tuple[list[Field], int, int]:
    """Fields of the attribute file, where its rows start, and their width."""
    path = shapes[:-4] + ".dbf"
    start, width = struct.unpack("<2H", _read(files, path, 8, 4))
    head = _read(files, path, 32, start - 32)
    found = []
    for at in range(0, len(head) - 31, 32):
        if head[at] == 13:
            break
        name, code, size, decimals = struct.unpack_from("<11sc4x2B", head, at)
        found.append(Field(name.split(b"\0")[0].decode("utf-8", "replace"), code.decode(), size, decimals))
    return found, start, width


class ShapefileSource(DataSource):
    """Spark data source ``shapefile``; see :func:`read_shapefiles` and :func:`write_shapefiles`."""

    @classmethod
    def name(cls) -> str:
        return "shapefile"

    def _shapes(self) -> list[str]:
        files, path = _open(self.options["path"])
        if path.lower().endswith(".shp"):
            return [path]
        found = sorted(i.path for i in files.get_file_info(fs.FileSelector(path)) if i.path.lower().endswith(".shp"))
        if not found:
            raise FileNotFoundError(f"no .shp file in {path}")
        return found

    def schema(self) -> T.StructType:
        fields, _, _ = _fields(_open(self.options["path"])[0], self._shapes()[0])
        return T.StructType([*(T.StructField(f.name, f.type()) for f in fields), T.StructField(SHAPE, T.StringType()), T.StructField(CRS, T.StringType())])

    def reader(self, schema: T.StructType) -> DataSourceReader:
        return ShapefileReader(self.options["path"], self._shapes(), int(self.options.get("records", RECORDS)), schema.names)

    def writer(self, schema: T.StructType, overwrite: bool) -> DataSourceWriter:
        if overwrite:
            raise ValueError("a layer is only written to a new folder")
        return ShapefileWriter(self.options["path"], schema, int(self.options["srid"]), int(self.options.get("records", RECORDS)))


@dataclass
class Records(InputPartition):
    shapes: str
    first: int
    count: int


class ShapefileReader(DataSourceReader):
    def __init__(self, path: str, shapes: list[str], records: int, names: list[str]):
        self.path, self.shapes, self.records, self.names = path, shapes, records, names

    def partitions(self) -> list[Records]:
        files, _ = _open(self.path)
        sizes = {s: (files.get_file_info(s[:-4] + ".shx").size - 100) // 8 for s in self.shapes}
        return [Records(s, at, min(self.records, n - at)) for s, n in sizes.items() for at in range(0, n, self.records)] or [Records(self.shapes[0], 0, 0)]

    def read(self, partition: Records) -> Iterator[tuple]:
        files, _ = _open(self.path)
        shapes, first, count = partition.shapes, partition.first, partition.count
        fields, start, width = _fields(files, shapes)
        if [f.name for f in fields] != self.names[:-2]:
            raise ValueError(f"{shapes} has other attributes than the first file of its folder")
        encoding, crs = _beside(files, shapes, ".cpg") or "latin-1", _beside(files, shapes, ".prj")
        index = np.frombuffer(_read(files, shapes[:-4] + ".shx", 100 + 8 * first, 8 * count), ">i4").reshape(-1, 2).astype("int64") * 2
        attributes = _read(files, shapes[:-4] + ".dbf", start + width * first, width * count)
        with files.open_input_file(shapes) as file:
            for i, (offset, size) in enumerate(index.tolist()):
                row, at, values = attributes[i * width:(i + 1) * width], 1, []
                if row[:1] == b"*":
                    continue
                for field in fields:
                    values.append(field.value(row[at:at + field.width], encoding))
                    at += field.width
                yield (*values, shape_to_wkt(file.read_at(size, offset + 8)), crs)


# ----------------------------------------------------------------------------- writing

@dataclass
class Written(WriterCommitMessage):
    names: list[str]


class ShapefileWriter(DataSourceWriter):
    """Tasks write to a folder of this run beside the target, which takes the target's name in the end."""

    def __init__(self, path: str, schema: T.StructType, srid: int, records: int):
        self.path, self.srid, self.records, self.names = path.rstrip("/"), srid, records, schema.names
        files, target = _open(self.path)
        if files.get_file_info(target).type != fs.FileType.NotFound:
            raise FileExistsError(f"{path} exists already")
        self.unfinished = f"{target}._writing-{uuid.uuid4().hex}"
        self.columns = [(i, f) for i, f in enumerate(schema) if f.name not in (SHAPE, CRS)]
        short = [f.name.encode()[:MAX_NAME].lower() for _, f in self.columns]
        if len(set(short)) < len(short):
            raise ValueError("column names must differ in their first ten bytes")
        for _, field in self.columns:
            self._coded(field.dataType, None)

    @staticmethod
    def _coded(kind: T.DataType, value) -> tuple[str, int, int, bytes]:
        """Field code, least width, decimals and text of a value."""
        if isinstance(kind, T.BooleanType):
            return "L", 1, 0, b"?" if value is None else b"FT"[value:value + 1]
        if isinstance(kind, T.DateType):
            return "D", 8, 0, b"" if value is None else value.strftime("%Y%m%d").rjust(8, "0").encode()
        if isinstance(kind, T.IntegralType):
            return "N", 20, 0, b"" if value is None else str(value).rjust(20).encode()
        if isinstance(kind, T.FractionalType):
            return "F", 24, 15, b"" if value is None else repr(float(value)).rjust(24).encode()
        if not isinstance(kind, T.StringType):
            raise ValueError(f"shapefiles can't hold {kind.simpleString()}; cast it to string")
        text = (value or "").encode()
        if len(text) > MAX_TEXT:
            raise ValueError(f"text of {len(text)} bytes; shapefiles hold at most {MAX_TEXT}")
        return "C", max(1, len(text)), 0, text

    def write(self, iterator: Iterator) -> Written:
        files, _ = _open(self.path)
        files.create_dir(self.unfinished)
        waiting, names = {}, []
        place = self.names.index(SHAPE)
        for row in iterator:
            kind, content, points = wkt_to_shape(row[place])
            waiting.setdefault(kind, []).append((content, points, tuple(row)))
            if len(waiting[kind]) == self.records:
                names.append(self._write_set(files, kind, waiting.pop(kind)))
        return Written(names + [self._write_set(files, kind, rows) for kind, rows in waiting.items()])

    def _write_set(self, files: fs.FileSystem, kind: int, rows: list[tuple]) -> str:
        name = f"part-{uuid.uuid4().hex}"

        def put(ending: str, content: bytes) -> None:
            with files.open_output_stream(f"{self.unfinished}/{name}{ending}") as out:
                out.write(content)

        sizes = np.array([len(content) for content, _, _ in rows]) // 2
        starts = 50 + np.cumsum([0, *(sizes[:-1] + 4)])
        every = np.concatenate([points for _, points, _ in rows])
        box = [*every.min(axis=0), *every.max(axis=0)] if len(every) else [0.0] * 4

        def head(words: int) -> bytes:
            return struct.pack(">7i", 9994, 0, 0, 0, 0, 0, words) + struct.pack("<2i8d", 1000, kind, *box, 0, 0, 0, 0)

        put(".shp", head(50 + int(sizes.sum()) + 4 * len(rows)) + b"".join(
            struct.pack(">2i", i + 1, size) + content for i, (size, (content, _, _)) in enumerate(zip(sizes.tolist(), rows))))
        put(".shx", head(50 + 4 * len(rows)) + np.stack([starts, sizes], axis=1).astype(">i4").tobytes())

        fields, cells = b"", []
        for place, column in self.columns:
            coded = [self._coded(column.dataType, row[place]) for _, _, row in rows]
            code, _, decimals, _ = coded[0]
            width = max(c[1] for c in coded)
            fields += struct.pack("<11sc4x2B14x", column.name.encode()[:MAX_NAME], code.encode(), width, decimals)
            cells.append([c[3].ljust(width) for c in coded])
        width = 1 + sum(len(column[0]) for column in cells)
        put(".dbf", struct.pack("<4BI2H20x", 3, 100, 1, 1, len(rows), 33 + len(fields), width) + fields + b"\r"
            + b"".join(b" " + b"".join(row) for row in (zip(*cells) if cells else [()] * len(rows))) + b"\x1a")
        put(".prj", CRS_TEXTS[self.srid].encode())
        put(".cpg", b"UTF-8")
        return name

    def commit(self, messages: list[Written | None]) -> None:
        files, target = _open(self.path)
        kept = {name for message in messages if message for name in message.names}
        files.create_dir(self.unfinished)
        if not kept:
            self._write_empty(files)
        # Tasks that ran twice or were lost may have left sets that no message names.
        for info in files.get_file_info(fs.FileSelector(self.unfinished)):
            if kept and info.base_name.rsplit(".", 1)[0] not in kept:
                files.delete_file(info.path)
        files.move(self.unfinished, target)

    def _write_empty(self, files: fs.FileSystem) -> None:
        """A table without rows keeps its columns: a set with one record that is marked as deleted."""
        nothing = tuple(None for _ in self.names)
        name = self._write_set(files, 0, [(struct.pack("<i", 0), np.empty((0, 2)), nothing)])
        path = f"{self.unfinished}/{name}.dbf"
        content = bytearray(_read(files, path))
        content[struct.unpack_from("<H", content, 8)[0]] = ord("*")
        with files.open_output_stream(path) as out:
            out.write(bytes(content))

    def abort(self, messages: list[Written | None]) -> None:
        files, _ = _open(self.path)
        if files.get_file_info(self.unfinished).type == fs.FileType.Directory:
            files.delete_dir(self.unfinished)
