"""Cleaning and conforming operators: DataFrame in, DataFrame out, one projection each."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedfold.functions.values import cut_width, filled, round_half_away, round_half_even

# Spark type each declared staging type is loaded as.  Integers are 64-bit so that values
# beyond 32 bits survive; 'float' is widened to double.
DECLARED_TO_SPARK = {
    "text": T.StringType(),
    "int": T.LongType(),
    "bigint": T.LongType(),
    "float": T.DoubleType(),
}


def declared_spark_type(declared: str) -> T.DataType:
    """Spark type for a declared SQL type such as 'int' or 'varchar(20)'."""
    base = declared.split("(")[0].strip().lower()
    if base in ("varchar", "char"):
        return T.StringType()
    return DECLARED_TO_SPARK[base]


def declared_width(declared: str) -> int | None:
    """Width of a declared 'varchar(n)', else None."""
    if "(" in declared and declared.lower().startswith(("varchar", "char")):
        return int(declared.split("(")[1].rstrip(")"))
    return None


def require_columns(df: DataFrame, cols: Iterable[str]) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"columns not found: {missing}")


def drop_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop the named columns; an absent column is an error rather than silently ignored."""
    cols = list(cols)
    require_columns(df, cols)
    return df.drop(*cols)


def fill_missing(df: DataFrame, cols: Iterable[str] | None = None, text_fill: str = "0") -> DataFrame:
    """Zero-fill missing values in every (or the listed) column, keeping names, order and types.

    Null and NaN numbers become 0 and null or empty text becomes '0'; whitespace-only text and
    all other values stay.  Filling twice equals filling once.
    """
    chosen = set(df.columns if cols is None else cols)
    require_columns(df, chosen)
    return df.select(*[
        filled(F.col(f"`{f.name}`"), f.dataType, text_fill).alias(f.name) if f.name in chosen
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def round_to_integers(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Round the listed columns to bigint, halves away from zero."""
    cols = set(cols)
    require_columns(df, cols)
    return df.select(*[
        round_half_away(F.col(f"`{f.name}`"), f.dataType).alias(f.name) if f.name in cols
        else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def _conform_column(field: T.StructField, name: str, declared: str) -> F.Column:
    col = F.col(f"`{field.name}`")
    target = declared_spark_type(declared)
    if isinstance(target, T.LongType):
        if isinstance(field.dataType, (T.DoubleType, T.FloatType, T.DecimalType, T.StringType)):
            return round_half_away(col, field.dataType).alias(name)
        return col.cast(T.LongType()).alias(name)
    return col.cast(target).alias(name)


def conform(df: DataFrame, layout: list[tuple[str, str]], by: str = "position",
            exclude: Iterable[str] = ()) -> DataFrame:
    """Bind a table to a declared layout and convert each column to its declared type.

    ``by='position'`` binds the i-th column to the i-th declared name, as a positional load
    does; ``by='name'`` binds on names.  Columns in ``exclude`` (such as a landing timestamp)
    are left out first.  A wrong column count, or an absent name, is an error.  Integer
    columns become bigint, rounding fractions halves away from zero; 'float' becomes double.
    """
    exclude = set(exclude)
    fields = [f for f in df.schema.fields if f.name not in exclude]
    if by == "position":
        if len(fields) != len(layout):
            raise ValueError(f"expected {len(layout)} columns, found {len(fields)}")
        pairs = zip(fields, layout)
    elif by == "name":
        by_name = {f.name: f for f in fields}
        require_columns(df, [name for name, _ in layout])
        pairs = [(by_name[name], (name, declared)) for name, declared in layout]
    else:
        raise ValueError("by must be 'position' or 'name'")
    return df.select(*[_conform_column(f, name, declared) for f, (name, declared) in pairs])


def enforce_width(df: DataFrame, widths: Mapping[str, int], on_overflow: str = "cut") -> DataFrame:
    """Apply declared text widths: cut longer values, or fail on them with ``on_overflow='error'``."""
    require_columns(df, widths)
    out = []
    for name in df.columns:
        col = F.col(f"`{name}`")
        if name in widths:
            n = widths[name]
            if on_overflow == "cut":
                col = cut_width(col, n)
            elif on_overflow == "error":
                col = F.when(F.length(col) > n, F.raise_error(
                    F.lit(f"value longer than {n} characters in {name}"))).otherwise(col)
            else:
                raise ValueError("on_overflow must be 'cut' or 'error'")
        out.append(col.alias(name))
    return df.select(*out)


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Keep rows with no null in any column; empty text and NaN count as values."""
    condition = F.lit(True)
    for name in df.columns:
        condition = condition & F.col(f"`{name}`").isNotNull()
    return df.where(condition)


def select_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Project the named columns in the given order."""
    cols = list(cols)
    require_columns(df, cols)
    return df.select(*[F.col(f"`{c}`") for c in cols])


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    require_columns(df, mapping)
    return df.withColumnsRenamed(dict(mapping))


def dedupe_column_names(df: DataFrame) -> DataFrame:
    """Keep the first column of each repeated name.

    Repeated names are ambiguous in Spark, so columns are first renamed by position.
    """
    positional = df.toDF(*[f"_c{i}" for i in range(len(df.columns))])
    seen: dict[str, int] = {}
    for i, name in enumerate(df.columns):
        seen.setdefault(name, i)
    return positional.select(*[F.col(f"_c{i}").alias(name) for name, i in seen.items()])


def split_by_type(df: DataFrame, types: tuple[type, ...]) -> tuple[DataFrame, DataFrame]:
    """Separate the columns of the given Spark types from the rest, keeping order."""
    matching = [f.name for f in df.schema.fields if isinstance(f.dataType, types)]
    rest = [f.name for f in df.schema.fields if not isinstance(f.dataType, types)]
    return df.select(*[F.col(f"`{c}`") for c in matching]), df.select(*[F.col(f"`{c}`") for c in rest])


def round_floats(df: DataFrame, scale: int = 2) -> DataFrame:
    """Round every floating column to ``scale`` decimals, halves to even, keeping column order."""
    return df.select(*[
        round_half_even(F.col(f"`{f.name}`"), scale).alias(f.name)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])


def to_decimal(df: DataFrame, cols: Iterable[str], precision: int = 20, scale: int = 2) -> DataFrame:
    """Convert the listed columns to fixed point, rounding halves to even at ``scale``."""
    cols = set(cols)
    require_columns(df, cols)
    return df.select(*[
        F.bround(F.col(f"`{f.name}`").cast(T.DecimalType(38, 10)), scale)
        .cast(T.DecimalType(precision, scale)).alias(f.name) if f.name in cols else F.col(f"`{f.name}`")
        for f in df.schema.fields
    ])
