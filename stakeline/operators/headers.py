"""Map each release's columns to logical fields, using aliases to handle schema drift."""

from collections import Counter
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from stakeline.errors import SchemaDriftError
from stakeline.functions.text import snake_case_name
from stakeline.home_health import Field

_METADATA_COLUMNS = ("row_ord", "snapshot_date", "loaded_at")


def normalize_headers(df: DataFrame) -> DataFrame:
    """Rename every column to snake case. Raises if two headers would get the same name."""
    names = [snake_case_name(header) for header in df.columns]
    if duplicates := sorted(
        name for name, count in Counter(names).items() if count > 1
    ):
        raise SchemaDriftError(
            f"Several headers normalize to {', '.join(duplicates)}. Headers seen: {df.columns}"
        )
    return df.toDF(*names)


def bind_fields(columns: Sequence[str], fields: Iterable[Field]) -> dict[str, str]:
    """Map each available field to its source column. Raises if a required field is missing."""
    matches = {
        field: [name for name in field.aliases if name in columns] for field in fields
    }
    if missing := [
        field.name for field, names in matches.items() if field.required and not names
    ]:
        raise SchemaDriftError(
            f"No column carries {', '.join(missing)}. Columns seen: {sorted(columns)}. "
            "If the publisher renamed it, add the new header to the aliases in a vocabulary file."
        )
    return {field.name: names[0] for field, names in matches.items() if names}


def select_by_alias(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select snake-case columns as string-typed logical fields, along with the metadata columns.

    The first alias present in the schema is used. Null values never fall back to another alias.
    """
    column_map = bind_fields(df.columns, fields)
    dtypes = dict(df.dtypes)

    def build_expr(field: Field) -> str:
        if field.name in column_map:
            return as_text(column_map[field.name], dtypes[column_map[field.name]])
        return "string(row_ord)" if field.distinct_when_absent else "string(NULL)"

    metadata_cols = [name for name in _METADATA_COLUMNS if name in dtypes]
    return df.selectExpr(
        *metadata_cols, *(f"{build_expr(field)} AS `{field.name}`" for field in fields)
    )


def union_snapshots(
    releases: Iterable[DataFrame], fields: Sequence[Field]
) -> DataFrame | None:
    """Map each release to a common schema and union them. Return None if there are no releases."""
    mapped_dfs = [select_by_alias(release, fields) for release in releases]
    return reduce(DataFrame.unionByName, mapped_dfs) if mapped_dfs else None


def as_text(column: str, data_type: str) -> str:
    """Return a SQL expression that casts a snake-case column to string.

    Integer-valued floats keep all their digits, where a plain cast would use scientific notation.
    """
    quoted_col = f"`{column}`"
    if data_type not in ("float", "double"):
        return f"string({quoted_col})"
    bigint_expr = f"try_cast({quoted_col} AS bigint)"
    return f"""
        CASE WHEN {bigint_expr} = {quoted_col} THEN string({bigint_expr})
             WHEN NOT isnan({quoted_col}) THEN string({quoted_col}) END"""
