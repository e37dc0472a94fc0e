"""Stored layer tables: read by name, overwrite, create once, refresh by name.

Layers (``bronze``, ``silver``, ``gold``, ``warehouse``) are catalog databases.
Tables are stored in a configurable format, Parquet by default.

Every write goes to a new folder beside the earlier ones, and the table is then
pointed at it by one metadata statement.  A failed write or a failed swap leaves
the old rows in place, readers of the old rows are not disturbed, and no data is
moved.  Folders of earlier versions are never deleted here: expire them with the
storage's own retention rules.  With a transactional format (``delta``,
``iceberg``) an overwrite is that format's own atomic commit instead.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from strata.functions.columns import qcol, resolve_present
from strata.functions.sizes import expected_bytes
from strata.sources.files import DENSE, remove_new

TRANSACTIONAL_FORMATS = frozenset({"delta", "iceberg"})

# A bucket is filled by every writing task, so more or smaller ones would mean very small files.
BUCKET_BYTES, MOST_BUCKETS, LARGEST_BUCKET_BYTES = 8 << 20, 128, 64 << 20


class TableExistsError(RuntimeError):
    """A create-once target already exists."""


class TableMissingError(RuntimeError):
    """A refresh target does not exist."""


class ColumnMismatchError(ValueError):
    """A refresh result does not have exactly the target table's columns."""


@dataclass(frozen=True)
class Layers:
    """Where the layer databases live and how their tables are stored.

    ``root``    storage root; each layer database is created at
                ``<root>/<database>.db``.  ``None`` uses the session's warehouse.
    ``suffix``  appended to every database name (``gold`` + ``_daily``), so that
                independent deployments can share one catalog.
    ``fmt``     table format of every layer table.
    ``catalog`` catalog holding the layer databases (``catalog.layer.table``
                names); ``None`` uses the session's current catalog.
    """

    root: str | None = None
    suffix: str = ""
    fmt: str = "parquet"
    catalog: str | None = None

    def database(self, layer: str) -> str:
        return f"{layer}{self.suffix}"

    def table(self, layer: str, name: str) -> str:
        prefix = f"{self.catalog}." if self.catalog else ""
        return f"{prefix}{self.database(layer)}.{name}"

    def ensure(self, spark: SparkSession, layer: str) -> None:
        """Create the layer database if absent."""
        db = self.database(layer)
        location = ""
        if self.root is not None:
            location = f" LOCATION '{self.root.rstrip('/')}/{db}.db'"
        qualified = f"{self.catalog}.{db}" if self.catalog else db
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(qualified)}{location}")


def split_name(name: str) -> list[str]:
    """Split a dotted table name into parts, honouring backtick quoting."""
    parts, buf, quoted, i = [], [], False, 0
    while i < len(name):
        ch = name[i]
        if ch == "`":
            if quoted and i + 1 < len(name) and name[i + 1] == "`":
                buf.append("`")
                i += 1
            else:
                quoted = not quoted
        elif ch == "." and not quoted:
            parts.append("".join(buf))
            buf = []
        else:
            buf.append(ch)
        i += 1
    parts.append("".join(buf))
    if quoted or any(p == "" for p in parts):
        raise ValueError(f"malformed table name {name!r}")
    return parts


def quote(name: str) -> str:
    """Backtick-quote each part of a dotted name."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in split_name(name))


def _join(parts: Iterable[str]) -> str:
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _beside(quoted_name: str, purpose: str) -> str:
    """A new table name in the same database."""
    *database, table = split_name(quoted_name)
    return _join([*database, f"{table}__{purpose}_{uuid.uuid4().hex[:12]}"])


def _text(value: str) -> str:
    """``value`` as a SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _resolve(spark: SparkSession, name: str, catalog_aliases: Iterable[str] = ()) -> str:
    parts = split_name(name)
    if len(parts) == 3:
        current = spark.catalog.currentCatalog()
        aliases = {a.lower() for a in catalog_aliases} | {current.lower()}
        if parts[0].lower() in aliases:
            parts = [current] + parts[1:]
    if len(parts) not in (1, 2, 3):
        raise ValueError(f"table name {name!r} must have one to three parts")
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def read_table(spark: SparkSession, name: str, catalog_aliases: Iterable[str] = ()) -> DataFrame:
    """All rows of a stored table named ``layer.table`` or ``catalog.layer.table``.

    Names are matched without regard to case.  A three-part name whose first part
    is the current catalog (or one of ``catalog_aliases``, such as the name a
    warehouse uses for the lakehouse) names the same table as the two-part form.
    An unknown table raises ``AnalysisException``.
    """
    return spark.table(_resolve(spark, name, catalog_aliases))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(_resolve(spark, name))


def _new_folder(spark: SparkSession, target: str) -> str:
    """A folder for a new version of ``target``, in the folder of its database."""
    *database, table = split_name(target)
    root = spark.catalog.getDatabase(_join(database) if database else spark.catalog.currentDatabase())
    return f"{root.locationUri.rstrip('/')}/{table.lower()}-{uuid.uuid4().hex[:12]}"


def _write(df: DataFrame, folder: str, fmt: str) -> int:
    """Write ``df`` into the new ``folder``; return the rows written."""
    obs = Observation()
    try:
        counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        counted.write.format(fmt).options(**DENSE.get(fmt.lower(), {})).save(folder)
    except BaseException:
        remove_new(df.sparkSession, folder)
        raise
    return int(obs.get["rows"])


def _bucket_count(df: DataFrame) -> int:
    """Into how many buckets to store ``df``; 0 if it is too small or too large for any.

    Powers of two, so that a table that grows a little keeps its layout.
    """
    size = expected_bytes(df)
    if not BUCKET_BYTES < size <= MOST_BUCKETS * LARGEST_BUCKET_BYTES:
        return 0
    return min(MOST_BUCKETS, 2 ** math.ceil(math.log2(size / BUCKET_BYTES)))


def _write_buckets(df: DataFrame, name: str, folder: str, fmt: str, key: str, buckets: int) -> int:
    """Write ``df`` into the new ``folder`` as table ``name``, in buckets of ``key``; return the rows written."""
    obs = Observation()
    try:
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.format(fmt)
        writer = writer.options(**DENSE.get(fmt.lower(), {}), path=folder)
        writer.bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    except BaseException:
        remove_new(df.sparkSession, folder)
        raise
    return int(obs.get["rows"])


def _register(df: DataFrame, name: str, folder: str, fmt: str) -> None:
    """Create table ``name`` over the files that ``df`` was written to."""
    reader = df.sparkSession.read.format(fmt).schema(df.schema)
    df.sparkSession.catalog.createTable(name, path=folder, source=fmt, schema=reader.load(folder).schema)


def _details(spark: SparkSession, target: str) -> dict[str, str]:
    """What the catalog says about a table besides its columns, such as ``Provider``."""
    rows = [(r[0], r[1]) for r in spark.sql(f"DESCRIBE TABLE EXTENDED {target}").collect()]
    names = [name for name, _ in rows]
    details = dict(rows[names.index("# Detailed Table Information") + 1 :])
    if "# Partition Information" in names:
        details["Partitioned"] = "true"
    return details


def _plain(details: dict[str, str]) -> bool:
    """Whether a table is nothing but the files of one folder."""
    return "Partitioned" not in details and details.get("Num Buckets", "-1") in ("-1", "0")


def _in_buckets(details: dict[str, str], key: str, buckets: int) -> bool:
    """Whether a table is the files of one folder in so many buckets of ``key``."""
    found = details.get("Num Buckets"), details.get("Bucket Columns")
    return "Partitioned" not in details and found == (str(buckets), f"[{_join([key])}]")


def _point_to(spark: SparkSession, target: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {target} SET LOCATION {_text(folder)}")
    spark.catalog.refreshTable(target)


def _rename(spark: SparkSession, old: str, new: str) -> None:
    spark.sql(f"ALTER TABLE {old} RENAME TO {_join(split_name(new)[-2:])}")


def _take_place(spark: SparkSession, stage: str, target: str) -> None:
    """Give table ``stage`` the name ``target``; the earlier table stays under a new name."""
    earlier = _beside(target, "replaced")
    _rename(spark, target, earlier)
    try:
        _rename(spark, stage, target)
    except BaseException:
        _rename(spark, earlier, target)
        raise


def overwrite_table(df: DataFrame, name: str, *, fmt: str = "parquet", bucket_by: str | None = None) -> int:
    """Create ``name`` or replace all of its rows; the table takes ``df``'s schema.

    Returns the number of rows written (gathered during the write, no rescan).
    If anything fails, the earlier contents are left intact.  A table whose columns,
    format or layout change is replaced by a new one, and the earlier table stays in
    the catalog as ``<name>__replaced_<id>``.

    ``bucket_by`` names a column that the table is joined on later.  Rows are then stored in
    buckets of it, if ``df`` has it, and such joins need not shuffle them.  Small tables, very
    large ones (more than 8 GB) and those of transactional formats are stored without buckets.
    """
    spark = df.sparkSession
    target = _resolve(spark, name)
    if fmt.lower() in TRANSACTIONAL_FORMATS:
        obs = Observation()
        (
            df.observe(obs, F.count(F.lit(1)).alias("rows"))
            .write.format(fmt)
            .mode("overwrite")
            .option("overwriteSchema", "true")
            .saveAsTable(target)
        )
        return int(obs.get["rows"])
    folder = _new_folder(spark, target)
    key = resolve_present(df, [bucket_by] if bucket_by else [])
    buckets = _bucket_count(df) if key else 0
    if buckets:
        return _overwrite_in_buckets(df, target, folder, fmt, key[0], buckets)
    rows = _write(df, folder, fmt)
    if not spark.catalog.tableExists(target):
        _register(df, target, folder, fmt)
        return rows
    details = _details(spark, target)
    same_format = details.get("Provider", "").lower() == fmt.lower()
    if same_format and _plain(details) and spark.table(target).dtypes == df.dtypes:
        _point_to(spark, target, folder)
    else:
        stage = _beside(target, "staging")
        _register(df, stage, folder, fmt)
        _take_place(spark, stage, target)
    return rows


def _overwrite_in_buckets(df: DataFrame, target: str, folder: str, fmt: str, key: str, buckets: int) -> int:
    spark, stage = df.sparkSession, _beside(target, "staging")
    rows = _write_buckets(df, stage, folder, fmt, key, buckets)
    try:
        if not spark.catalog.tableExists(target):
            _rename(spark, stage, target)
            return rows
        details = _details(spark, target)
        same_format = details.get("Provider", "").lower() == fmt.lower()
        if same_format and _in_buckets(details, key, buckets) and spark.table(target).dtypes == df.dtypes:
            _point_to(spark, target, folder)
        else:
            _take_place(spark, stage, target)
    finally:
        # The files belong to the folder, not to the staging table, and stay.
        spark.sql(f"DROP TABLE IF EXISTS {stage}")
    return rows


def create_table(df: DataFrame, name: str, *, fmt: str = "parquet") -> int:
    """Create ``name`` from ``df``; refuse (``TableExistsError``) if it already exists.

    The table's layer (database) is created first if absent.  An existing table
    is left unchanged.  Returns the number of rows written.
    """
    spark = df.sparkSession
    target = _resolve(spark, name)
    if spark.catalog.tableExists(target):
        raise TableExistsError(f"table {name} already exists")
    database = split_name(target)[:-1]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_join(database)}")
    folder = _new_folder(spark, target)
    rows = _write(df, folder, fmt)
    try:
        _register(df, target, folder, fmt)
    except AnalysisException as exc:
        remove_new(spark, folder)
        if spark.catalog.tableExists(target):
            raise TableExistsError(f"table {name} was created concurrently") from exc
        raise
    return rows


def aligned_to_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` with its columns matched to table ``name``'s by name, ignoring case and order.

    The result has the table's column order, names and types.  Raises
    ``TableMissingError`` for a missing table and ``ColumnMismatchError`` when a
    table column is missing from ``df`` or ``df`` has an extra column.
    """
    target = _resolve(spark, name)
    if not spark.catalog.tableExists(target):
        raise TableMissingError(f"table {name} does not exist")
    schema = spark.table(target).schema
    index: dict[str, str] = {}
    for c in df.columns:
        if c.lower() in index:
            raise ColumnMismatchError(f"result has two columns named {c!r}")
        index[c.lower()] = c
    wanted = {f.name.lower() for f in schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in index]
    extra = [c for c in df.columns if c.lower() not in wanted]
    if missing or extra:
        raise ColumnMismatchError(
            f"cannot refresh {name}: missing columns {missing}, extra columns {extra}"
        )
    return df.select(
        *[
            qcol(index[f.name.lower()]).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def refresh_table(df: DataFrame, name: str) -> int:
    """Replace all rows of the existing table ``name``, keeping its definition.

    Columns are matched by name (see ``aligned_to_table``); a mismatch is
    rejected before anything is written.  Columns, format, layout, comment and
    properties stay as they are.  If anything fails, so do the old rows.  Returns
    the rows written.
    """
    spark = df.sparkSession
    target = _resolve(spark, name)
    aligned = aligned_to_table(spark, df, target)
    details = _details(spark, target)
    fmt = details.get("Provider", "parquet")
    if fmt.lower() in TRANSACTIONAL_FORMATS:
        obs = Observation()
        aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(target, overwrite=True)
        return int(obs.get["rows"])
    folder = _new_folder(spark, target)
    if _plain(details):
        rows = _write(aligned, folder, fmt)
        _point_to(spark, target, folder)
        return rows
    # Partitions and buckets belong to the definition, so Spark fills a table like the old one.
    stage = _beside(target, "staging")
    spark.sql(f"CREATE TABLE {stage} LIKE {target} LOCATION {_text(folder)}")
    obs = Observation()
    try:
        aligned.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(stage)
        for key, value in spark.sql(f"SHOW TBLPROPERTIES {target}").collect():
            spark.sql(f"ALTER TABLE {stage} SET TBLPROPERTIES ({_text(key)} = {_text(value)})")
        if details.get("Comment"):
            spark.sql(f"COMMENT ON TABLE {stage} IS {_text(details['Comment'])}")
        _take_place(spark, stage, target)
    except BaseException:
        spark.sql(f"DROP TABLE IF EXISTS {stage}")
        raise
    return int(obs.get["rows"])
