"""Case-insensitive column resolution.

Source systems deliver mixed-case column names (``CardId``) while job code and
SQL scripts often use lower case (``createddate``).  Spark resolves names
without regard to case by default; these helpers apply the same rule to the
column lists the operators take, and report every missing name at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Types whose values are equal exactly if their texts are.
_EXACT_AS_TEXT = (
    T.StringType(),
    T.BinaryType(),
    T.BooleanType(),
    T.ByteType(),
    T.ShortType(),
    T.IntegerType(),
    T.LongType(),
    T.DateType(),
    T.TimestampNTZType(),
)


def qcol(name: str) -> Column:
    """A column reference that is safe for names containing dots or spaces."""
    return F.col("`" + name.replace("`", "``") + "`")


def _index(columns: Sequence[str]) -> dict[str, str]:
    index: dict[str, str] = {}
    for c in columns:
        key = c.lower()
        if key in index and index[key] != c:
            raise ValueError(f"columns {index[key]!r} and {c!r} differ only in case")
        index[key] = c
    return index


def resolve_column(df: DataFrame | Sequence[str], name: str) -> str:
    """Return the stored name of ``name`` in ``df``; raise ``KeyError`` if absent."""
    return resolve_columns(df, [name])[0]


def resolve_columns(df: DataFrame | Sequence[str], names: Iterable[str]) -> list[str]:
    """Return the stored names of ``names``, in the order given.

    Raises ``KeyError`` listing every name that ``df`` lacks.
    """
    columns = df.columns if isinstance(df, DataFrame) else list(df)
    index = _index(columns)
    names = list(names)
    missing = [n for n in names if n.lower() not in index]
    if missing:
        raise KeyError(f"missing columns {missing}; available: {list(columns)}")
    return [index[n.lower()] for n in names]


def resolve_present(df: DataFrame | Sequence[str], names: Iterable[str]) -> list[str]:
    """Return the stored names of those ``names`` that are present; skip the rest."""
    columns = df.columns if isinstance(df, DataFrame) else list(df)
    index = _index(columns)
    return [index[n.lower()] for n in names if n.lower() in index]


def missing_columns(columns: Sequence[str], required: Iterable[str]) -> list[str]:
    """The required names absent from ``columns`` (case-insensitive), in required order."""
    present = {c.lower() for c in columns}
    return [r for r in required if r.lower() not in present]


def row_key(df: DataFrame) -> list[Column]:
    """Short columns ``k0``, ``k1``, ... that are equal for two rows exactly if the rows are; NULL equals NULL.

    ``k0`` is the SHA-256 digest of all values that have an exact text, each led by its length
    so that no two rows give the same bytes.  No two inputs with one digest are known.  Values
    of other types, such as floating-point numbers, stay columns of their own.
    """
    texts, others = [], []
    for field in df.schema.fields:
        value = qcol(field.name)
        if field.dataType in _EXACT_AS_TEXT:
            texts.append(value.cast("string"))
        else:
            others.append(value)
    led = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    digest = F.unhex(F.sha2(F.concat(F.lit(""), *led), 256))
    return [c.alias(f"k{i}") for i, c in enumerate([digest, *others])]


def has_map(dtype: T.DataType) -> bool:
    """Whether values of a type hold maps, which have no hash."""
    if isinstance(dtype, T.MapType):
        return True
    if isinstance(dtype, T.ArrayType):
        return has_map(dtype.elementType)
    if isinstance(dtype, T.StructType):
        return any(has_map(f.dataType) for f in dtype.fields)
    return False


def exact_as_text(dtype: T.DataType) -> bool:
    """Whether two values of a type are equal exactly if their texts, or their bits, are."""
    return dtype in _EXACT_AS_TEXT
