"""A keyed table of Parquet rows or JSON documents with upserts: one row per key, later writes replace earlier ones.

Each write is a folder of its own.  A small state file lists the folders that make up the table, and
the newest state counts.  A write therefore becomes visible as a whole, reads nothing of the table
and never touches rows that are already there; what a crash leaves behind is in no state.  Merging
folders works the same way, so it may run while streams write and others read.

States are switched by renaming a file, which the file system must do in one step, as HDFS does.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meteostream.sinks import fs

BASE = "base"


class KeyedTable:
    """``columns`` are those that the table keeps, all by default."""

    def __init__(self, path: str, key: Sequence[str], columns: Sequence[str] | None = None, documents: StructType | None = None,
                 base: DataFrame | None = None, merge_at: int = 8, readers_s: float = 600):
        """With the schema of its ``documents`` the table holds JSON instead of Parquet.

        A table without a state starts from the rows of ``base``, which are read where they are
        until a merge takes them over.  As soon as ``merge_at`` folders of like age lie side by
        side they become one.  Folders that this object has replaced are removed after
        ``readers_s`` seconds, which is how long a read may take.
        """
        self.path, self.key, self.documents, self.base = path, list(key), documents, base
        self.columns = list(columns) if columns else None
        self.merge_at, self.readers_s = merge_at, readers_s
        self._switching, self._merging = threading.Lock(), threading.Lock()
        self._made: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    # A layer is {"name": folder, "age": merges it has been through, "clears": conditions}.  A condition
    # hides the rows of earlier layers that meet it.

    def _state(self, spark: SparkSession) -> tuple[int, list[dict]]:
        versions = [int(n.removesuffix(".json")) for n in fs.names_in(spark, f"{self.path}/_states") if n.endswith(".json")]
        if not versions:
            return 0, [{"name": BASE, "age": 0, "clears": []}] if self.base is not None else []
        return max(versions), json.loads(fs.read_text(spark, self._state_file(max(versions))))

    def _state_file(self, version: int) -> str:
        return f"{self.path}/_states/{version:012d}.json"

    def _switch(self, spark: SparkSession, change: Callable[[list[dict]], list[dict]]) -> None:
        """Replace the newest state by what ``change`` makes of it, however many others do so at once."""
        with self._switching:
            while True:
                version, layers = self._state(spark)
                after = change(layers)
                if fs.publish_text(spark, self._state_file(version + 1), json.dumps(after)):
                    break
            self._made.add(self._state_file(version + 1))
            names = {layer["name"] for layer in after}
            gone = [f"{self.path}/{layer['name']}" for layer in layers if layer["name"] not in names]
            self._replaced += [(time.time(), path) for path in [self._state_file(version), *gone] if path in self._made]
            old = [path for since, path in self._replaced if time.time() - since >= self.readers_s]
            self._replaced = [x for x in self._replaced if x[1] not in old]
        for path in old:
            fs.remove(spark, path)
            self._made.discard(path)

    def _write(self, rows: DataFrame, age: int, clears: list[str]) -> dict:
        name = f"layer={uuid.uuid4().hex}x"
        self._made.add(f"{self.path}/{name}")
        rows = rows if self.columns is None else rows.select(*self.columns)
        rows.write.format("json" if self.documents else "parquet").save(f"{self.path}/{name}")
        return {"name": name, "age": age, "clears": clears}

    def upsert(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Add ``batch`` (one row per key), whose rows replace those of the same keys.

        A replayed batch gives each key the same row once more, so its number is not needed.
        """
        self._add(batch, [])

    def replace(self, rows: DataFrame, where: str) -> None:
        """Let ``rows`` take the place of every row that meets the SQL condition ``where``."""
        self._add(rows, [where])

    def put(self, rows: DataFrame) -> None:
        """Let ``rows`` be the whole table."""
        layer = self._write(rows, 0, [])
        self._switch(rows.sparkSession, lambda layers: [layer])

    def _add(self, rows: DataFrame, clears: list[str]) -> None:
        spark = rows.sparkSession
        layer = self._write(rows, 0, clears)
        self._switch(spark, lambda layers: [*layers, layer])
        with self._merging:
            while True:
                _, layers = self._state(spark)
                alike = next((i for i, x in enumerate(reversed(layers)) if x["age"] != layers[-1]["age"] or x["name"] == BASE), len(layers))
                if alike < self.merge_at:
                    break
                self._merge(spark, layers, len(layers) - alike)

    def merge(self, spark: SparkSession) -> None:
        """Make one folder of the whole table.  Batches that arrive meanwhile stay beside it."""
        with self._merging:
            _, layers = self._state(spark)
            if len(layers) > 1 or layers and layers[0]["name"] == BASE:
                self._merge(spark, layers, 0)

    def _merge(self, spark: SparkSession, layers: list[dict], first: int) -> None:
        some = layers[first:]
        merged = self._write(self._rows(spark, some), max(x["age"] for x in some) + 1, [c for x in some for c in x["clears"]] if first else [])

        def swap(now: list[dict]) -> list[dict]:
            # Layers are added at the end; if one of these is gone, another merge was quicker.
            return [*now[:first], merged, *now[first + len(some):]] if now[first:first + len(some)] == some else now

        self._switch(spark, swap)

    def _rows(self, spark: SparkSession, layers: list[dict]) -> DataFrame | None:
        names = [x["name"] for x in layers]
        folders = [f"{self.path}/{n}" for n in names if n != BASE]
        rows = None
        if folders:
            reader = spark.read.option("basePath", self.path)
            # Documents are read by their schema, which must name the folder's column too.
            rows = reader.schema(StructType([*self.documents]).add("layer", "string")).json(folders) if self.documents else reader.parquet(*folders)
            place = F.array_position(F.array(*(F.lit(n.removeprefix("layer=")) for n in names)), F.col("layer"))
            rows = rows.withColumn("layer", place)
        if BASE in names:
            base = self.base.withColumn("layer", F.lit(1).cast("long"))
            rows = base if rows is None else base.unionByName(rows.select(*base.columns))
        if rows is None:
            return None
        for place, layer in enumerate(layers, 1):
            for condition in layer["clears"]:
                rows = rows.where((F.col("layer") >= place) | ~F.coalesce(F.expr(condition), F.lit(False)))
        columns = self.columns or [c for c in rows.columns if c != "layer"]
        if len(layers) == 1:
            return rows.select(*columns)
        # One aggregate a column: Spark hashes groups of plain numbers and times, but sorts all rows for a struct.
        newest = [F.max_by(c, "layer").alias(c) for c in columns if c not in self.key]
        return rows.groupBy(*self.key).agg(F.max("layer").alias("layer"), *newest).select(*columns)

    def exists(self, spark: SparkSession) -> bool:
        return bool(self._state(spark)[1])

    def read(self) -> DataFrame:
        """The table as the newest state has it; later writes do not change what is read."""
        spark = SparkSession.getActiveSession()
        rows = self._rows(spark, self._state(spark)[1])
        if rows is None:
            raise ValueError(f"nothing was written to {self.path} yet")
        return rows

    def folders(self, spark: SparkSession) -> list[str]:
        """Folders of the table that are there, replaced ones included."""
        return [n for n in fs.names_in(spark, self.path) if n.startswith("layer=")]


def measure_table(path: str, columns: Sequence[str] | None = None, key=("start_window", "idcity", "lon", "lat"), **settings) -> KeyedTable:
    """Table of window results, keyed by window start, station and position."""
    return KeyedTable(path, key, columns, **settings)


def station_keyed_table(path: str, columns: Sequence[str] | None = None) -> KeyedTable:
    return KeyedTable(path, ["id"], columns)
