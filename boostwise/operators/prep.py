"""Filters, label recodes, encoders and scalers.

Stateless steps are ``Column`` or ``DataFrame -> DataFrame`` functions. Fitted
steps (ordinal dictionaries, one-hot columns, z-score moments) are learned
with one aggregation, and the fitted state is small and bounded: one entry per
category or one pair of moments per column. Dictionaries are checked against a
size limit before they are folded into a projection as a literal map; a
larger one is joined instead.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dictionary that is inlined as a literal map in the plan.
MAX_INLINE_DICTIONARY = 50_000


# ---------------------------------------------------------------- cleaning


# Characters stripped from both ends of text: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\v"


def trim_text(c: Column) -> Column:
    """Strip leading and trailing white space; inner text and case are kept."""
    return F.btrim(c, F.lit(WHITESPACE))


def trim_string_columns(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim every string column (or the named ones), keeping column order."""
    names = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)
    }
    return df.select([trim_text(F.col(c)).alias(c) if c in names else F.col(c) for c in df.columns])


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN) in any column, or in ``subset``."""
    return df.na.drop(how="any", subset=list(subset) if subset else None)


def drop_missing_target(df: DataFrame, target: str) -> DataFrame:
    """Drop rows whose ``target`` is NULL or NaN; other NULLs stay."""
    return df.na.drop(how="any", subset=[target])


def keep_classes(df: DataFrame, column: str, classes: Sequence[str]) -> DataFrame:
    """Keep rows whose ``column`` equals one of ``classes`` exactly; NULL never matches."""
    return df.where(F.col(column).isin(list(classes)))


def exclude_class(df: DataFrame, column: str, value) -> DataFrame:
    """Remove one class; rows with a NULL label are dropped too."""
    return df.where(F.col(column) != F.lit(value))


def null_tokens(c: Column, tokens: Sequence[str]) -> Column:
    """NULL where the trimmed text equals a missing-value token."""
    return F.when(F.trim(c).isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


# ---------------------------------------------------------------- labels


def label_equals(c: Column, value: str, trim: bool = True) -> Column:
    """1 when the (trimmed) text equals ``value`` exactly, else 0; NULL gives 0."""
    v = trim_text(c) if trim else c
    return F.when(v == F.lit(value), F.lit(1)).otherwise(F.lit(0))


def label_above(c: Column, threshold: float = 0) -> Column:
    """1 when strictly above ``threshold``, else 0."""
    return F.when(c > F.lit(threshold), F.lit(1)).otherwise(F.lit(0))


def label_map(c: Column, mapping: dict) -> Column:
    """Recode through a dictionary; unmapped values and NULL give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.when(c.isNull(), F.lit(None)).otherwise(F.try_element_at(F.create_map(*pairs), c))


def signed_labels(y: Column) -> Column:
    """Recode 0/1 as -1/+1."""
    return (F.lit(2) * y - F.lit(1)).cast("int")


def select_categorical(schema: T.StructType, exclude: Sequence[str] = ()) -> list[tuple[int, str]]:
    """(position, name) of every string column, in schema order, leaving out ``exclude``."""
    return [
        (i, f.name)
        for i, f in enumerate(schema.fields)
        if isinstance(f.dataType, T.StringType) and f.name not in set(exclude)
    ]


# ---------------------------------------------------------------- ordinal codes


def ordinal_dictionary(df: DataFrame, columns: Sequence[str], numeric: bool = False) -> DataFrame:
    """Code dictionary ``(column, value, code)``: distinct values sorted, coded 0..k-1.

    Text sorts by Unicode code point (Spark compares UTF-8 bytes, which orders
    the same way). With ``numeric`` the values are ordered as DOUBLE and the
    value column is DOUBLE. NULLs are ignored. Built with one ``unpivot``, a
    ``distinct`` (partially aggregated) and a ranking window per column.
    """
    vtype = "double" if numeric else "string"
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("column"), F.col(c).cast(vtype).alias("value"))
                for c in columns
            ])
        ).alias("kv")
    ).select("kv.column", "kv.value").where(F.col("value").isNotNull()).distinct()
    w = F.row_number().over(Window.partitionBy("column").orderBy("value"))
    return stacked.select("column", "value", (w - 1).cast("int").alias("code"))


def collect_dictionary(dictionary: DataFrame, limit: int = MAX_INLINE_DICTIONARY) -> dict[str, list] | None:
    """Bring a dictionary to the Spark driver only if its size is within ``limit``.

    One job fetches at most ``limit + 1`` entries; seeing more than ``limit``
    means the dictionary is too large to inline, and None is returned.
    """
    rows = dictionary.orderBy("column", "code").limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    out: dict[str, list] = {}
    for r in rows:
        out.setdefault(r["column"], []).append(r["value"])
    return out


def ordinal_encode(df: DataFrame, columns: Sequence[str], numeric: bool = False,
                   dictionary: DataFrame | None = None, suffix: str = "") -> DataFrame:
    """Replace each column (or add ``<col><suffix>``) by its 0..k-1 code.

    A small dictionary becomes one literal map per column in a single
    projection; a dictionary above the inline limit is joined instead.
    """
    dictionary = dictionary if dictionary is not None else ordinal_dictionary(df, columns, numeric)
    vtype = "double" if numeric else "string"
    small = collect_dictionary(dictionary)
    if small is not None:
        exprs = {}
        for c in columns:
            values = small.get(c, [])
            pairs = []
            for code, v in enumerate(values):
                pairs += [F.lit(v).cast(vtype), F.lit(code)]
            m = F.create_map(*pairs) if pairs else F.create_map().cast(f"map<{vtype},int>")
            exprs[c] = F.try_element_at(m, F.col(c).cast(vtype)).cast("int")
        if suffix:
            return df.select("*", *[exprs[c].alias(f"{c}{suffix}") for c in columns])
        return df.select([exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])
    out = df
    for c in columns:
        d = dictionary.where(F.col("column") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"__code_{c}")
        )
        out = out.join(d, out[c].cast(vtype) == d[f"__v_{c}"], "left").drop(f"__v_{c}")
        target = f"{c}{suffix}" if suffix else c
        out = out.withColumn(target, F.col(f"__code_{c}")).drop(f"__code_{c}")
    return out


def encode_with(df: DataFrame, values_by_column: dict[str, list], numeric: bool = False) -> DataFrame:
    """Apply an already collected dictionary (sorted values per column) as literal maps."""
    vtype = "double" if numeric else "string"
    exprs = {}
    for c, values in values_by_column.items():
        pairs = []
        for code, v in enumerate(values):
            pairs += [F.lit(v).cast(vtype), F.lit(code)]
        m = F.create_map(*pairs) if pairs else F.create_map().cast(f"map<{vtype},int>")
        exprs[c] = F.try_element_at(m, F.col(c).cast(vtype)).cast("int")
    return df.select([exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def nullable_as_token(df: DataFrame, columns: Sequence[str], token: str = "nan") -> DataFrame:
    """Read NULL in the named columns as the category ``token``."""
    names = set(columns)
    return df.select([
        F.coalesce(F.col(c).cast("string"), F.lit(token)).alias(c) if c in names else F.col(c)
        for c in df.columns
    ])


# ---------------------------------------------------------------- one-hot


def one_hot_encode(df: DataFrame, columns: Sequence[str], dictionary: dict[str, list] | None = None) -> tuple[DataFrame, list[str]]:
    """One 0/1 column ``<col>_<value>`` per sorted category, placed after the other columns.

    Returns the frame and the names of the indicator columns in order.
    """
    if dictionary is None:
        dictionary = collect_dictionary(ordinal_dictionary(df, columns))
        if dictionary is None:
            raise ValueError("too many categories to one-hot encode")
    keep = [c for c in df.columns if c not in set(columns)]
    names: list[str] = []
    exprs = []
    for c in columns:
        for v in dictionary.get(c, []):
            name = f"{c}_{v}"
            names.append(name)
            exprs.append(F.col(c).eqNullSafe(F.lit(v)).cast("int").alias(name))
    return df.select(*[F.col(c) for c in keep], *exprs), names


# ---------------------------------------------------------------- scaling


def fit_standardizer(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Mean and population standard deviation of each column, in one aggregation."""
    aggs = []
    for c in columns:
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m_{c}"), F.stddev_pop(x).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def standardize(df: DataFrame, columns: Sequence[str], moments: dict[str, tuple[float, float]] | None = None) -> DataFrame:
    """Z-score the named columns; a constant column becomes 0. Others pass unchanged."""
    moments = moments if moments is not None else fit_standardizer(df, columns)
    exprs = {}
    for c, (m, s) in moments.items():
        x = F.col(c).cast("double")
        if s is None or s == 0 or m is None:
            exprs[c] = F.when(x.isNull(), F.lit(None).cast("double")).otherwise(F.lit(0.0))
        else:
            exprs[c] = (x - F.lit(float(m))) / F.lit(float(s))
    return df.select([exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


# ---------------------------------------------------------------- assembly


def assemble_features(df: DataFrame, id_col: str, feature_cols: Sequence[str], label: Column,
                      extra: Sequence[str] = ()) -> DataFrame:
    """``(id, features ARRAY<DOUBLE>, label)``; feature order is the given column order."""
    return df.select(
        F.col(id_col).alias("id"),
        # Quoted, since an indicator's name may hold a dot from its category.
        F.array(*[F.col("`" + c.replace("`", "``") + "`").cast("double") for c in feature_cols]).alias("features"),
        label.alias("label"),
        *[F.col(c) for c in extra],
    )
