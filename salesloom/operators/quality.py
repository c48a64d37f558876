"""Data quality checks. Findings are returned as DataFrames and include rows for passing checks."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, LongType, NumericType

from salesloom.functions.amounts import sum_or_zero
from salesloom.functions.id_blocks import bitmap_bucket, count_distinct_in_bucket
from salesloom.functions.sql_text import identifier, quote_literal
from salesloom.operators.lookups import fits_broadcast
from salesloom.operators.sets import union_all
from salesloom.scratch import materialize
from salesloom.sources.tables import SalesTables

WHOLE_TABLE = "*"
NON_NEGATIVE_COLUMNS = ("total_due",)


@dataclass(frozen=True)
class RangeRule:
    """Inclusive bounds for a column. A bound of None is not checked."""

    table: str
    column: str
    minimum: float | None = None
    maximum: float | None = None

    def is_broken(self) -> Column:
        value = F.col(self.column)
        return (value < F.lit(self.minimum)) | (value > F.lit(self.maximum))


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from the child table to the parent table. Both name the column `key`."""

    child: str
    parent: str
    key: str


RANGE_RULES = (
    RangeRule("order_header", "total_due", minimum=0),
    RangeRule("order_detail", "order_qty", minimum=1),
    RangeRule("order_detail", "unit_price", minimum=0),
    RangeRule("order_detail", "unit_price_discount", minimum=0, maximum=1),
    RangeRule("order_detail", "line_total", minimum=0),
)

FOREIGN_KEYS = (
    ForeignKey("order_detail", "order_header", "sales_order_id"),
    ForeignKey("order_detail", "product", "product_id"),
    ForeignKey("order_header", "sales_customer", "customer_id"),
    ForeignKey("product", "product_subcategory", "product_subcategory_id"),
    ForeignKey("product_subcategory", "product_category", "product_category_id"),
    # The reverse of the first foreign key, to detect orders without lines.
    ForeignKey("order_header", "order_detail", "sales_order_id"),
)

BUSINESS_KEYS = {
    "order_header": ("sales_order_number",),
    "order_detail": ("sales_order_id", "product_id"),
    "order_header_changes": ("sales_order_id", "modified_date"),
}


def profile_columns(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row, null and exact distinct counts of every column, reading each column once.

    Columns are unpivoted to (column index, value) rows, with one aggregation per data type.
    A separate distinct count per column would instead copy every full-width row once per column.
    """
    columns = [(table, field) for table, df in dfs.items() for field in df.schema]
    stack_args_by_type = defaultdict(lambda: defaultdict(list))
    for index, (table, field) in enumerate(columns):
        data_type = (
            LongType() if isinstance(field.dataType, IntegralType) else field.dataType
        )
        value = f"CAST({identifier(field.name)} AS {data_type.simpleString()})"
        stack_args_by_type[data_type][table].append(f"{index}, {value}")

    partial_counts = []
    for stack_args_by_table in stack_args_by_type.values():
        stacked = union_all(
            dfs[table].selectExpr(
                f"stack({len(pairs)}, {', '.join(pairs)}) AS (number, value)"
            )
            for table, pairs in stack_args_by_table.items()
        )
        partial_counts.append(_aggregate_value_counts(stacked))
    counts = (
        union_all(partial_counts)
        .groupBy("number")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("row_count", "null_count", "distinct_count")
            ]
        )
    )
    column_structs = ", ".join(
        f"struct({index}, {quote_literal(table)}, {quote_literal(field.name)})"
        for index, (table, field) in enumerate(columns)
    )
    column_metadata = counts.sparkSession.tvf.inline(F.expr(f"array({column_structs})"))
    return (
        column_metadata.toDF("number", "table_name", "column_name")
        .join(counts, "number", "left")
        .drop("number")
        .fillna(0)
    )


def check_completeness(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Check for empty tables, nulls and negative totals, with one scan per table and no shuffle.

    Every finding also includes its table's `row_count`.
    """
    return with_severity(
        union_all(
            _with_table_name(_check_table_completeness(df), name)
            for name, df in dfs.items()
        )
    )


def duplicate_rows(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's exact duplicate count (total minus distinct rows) without a full shuffle.

    The first column of each table is an id, and duplicate rows must share it, so a first pass finds
    the id buckets that contain a duplicate id. Tables with none are not read again. Otherwise the
    rows in those buckets are compared in full, or all rows if the buckets are too many to broadcast.
    """
    dfs = {name: _rename_by_position(df) for name, df in dfs.items()}
    bucketed_dfs = {name: _with_id_block(df) for name, df in dfs.items()}
    candidate_buckets = materialize(
        union_all(
            _with_table_name(_find_blocks_with_duplicates(df), name)
            for name, df in bucketed_dfs.items()
        )
    )
    candidate_tables = {
        row.table_name
        for row in candidate_buckets.select("table_name").distinct().collect()
    }

    def get_candidate_rows(name: str) -> DataFrame:
        if name not in candidate_tables:
            return dfs[name].limit(0)
        if not fits_broadcast(candidate_buckets):
            return dfs[name]
        table_buckets = F.broadcast(candidate_buckets).filter(
            F.col("table_name") == name
        )
        return bucketed_dfs[name].join(table_buckets, "_block", "left_semi")

    return union_all(
        _with_table_name(
            _count_duplicate_rows(get_candidate_rows(name), df.columns), name
        )
        for name, df in dfs.items()
    ).selectExpr("table_name", "surplus AS duplicate_rows")


def count_duplicates(
    tables: SalesTables, business_keys: Mapping[str, Sequence[str]] = BUSINESS_KEYS
) -> DataFrame:
    """Count the extra copies of full rows and of business keys per table. Nulls compare as equal."""
    duplicate_key_counts = union_all(
        _with_table_name(_count_duplicate_rows(tables[name], key), name)
        for name, key in business_keys.items()
    )
    return duplicate_key_counts.join(
        duplicate_rows(tables.pick(business_keys)), "table_name"
    ).selectExpr(
        "table_name", "row_count", "duplicate_rows", "surplus AS duplicate_keys"
    )


def validate_sources(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return the findings of `check_completeness` plus one duplicate-row finding per table."""
    duplicate_findings = _to_findings(
        duplicate_rows(dfs), "duplicate_rows", "duplicate_rows"
    )
    return check_completeness(dfs).unionByName(
        duplicate_findings, allowMissingColumns=True
    )


def pivot_findings_by_column(
    findings: DataFrame, dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Pivot the output of `validate_sources` to one row per table column."""
    column_structs = ", ".join(
        f"struct({quote_literal(table)}, {quote_literal(column)}, {position}, {quote_literal(dtype.lower())})"
        for table, df in dfs.items()
        for position, (column, dtype) in enumerate(df.dtypes, start=1)
    )
    column_metadata = findings.sparkSession.tvf.inline(
        F.expr(f"array({column_structs})")
    )
    table_stats = findings.groupBy("table_name").agg(
        F.max("row_count").alias("row_count"),
        F.expr(
            "max(violations) FILTER (WHERE check_name = 'duplicate_rows') AS duplicate_rows"
        ),
    )
    null_counts = findings.filter("check_name = 'nulls'").selectExpr(
        "table_name", "column_name", "violations AS null_count"
    )
    return (
        column_metadata.toDF("table_name", "column_name", "column_no", "column_type")
        .join(table_stats, "table_name")
        .join(null_counts, ["table_name", "column_name"])
    )


def check_ranges(
    tables: SalesTables, rules: Sequence[RangeRule] = RANGE_RULES
) -> DataFrame:
    """Return the checked count, violation count and smallest violating id for each range rule.

    Nulls are not violations. All rules for a table are checked in a single scan.
    """
    rules_by_table = groupby(
        sorted(rules, key=lambda rule: rule.table), key=lambda rule: rule.table
    )
    return union_all(
        _with_table_name(_check_table_ranges(tables[name], list(table_rules)), name)
        for name, table_rules in rules_by_table
    )


def orphans(
    tables: SalesTables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """For each foreign key, count child rows with a null key and those with no matching parent.

    Foreign keys on the same column and pair of tables, in either direction, share one aggregation.
    """
    fk_groups = defaultdict(list)
    for fk in foreign_keys:
        fk_groups[fk.key, frozenset([fk.child, fk.parent])].append(fk)
    return union_all(_count_orphans(tables, group) for group in fk_groups.values())


def find_order_total_mismatches(
    tables: SalesTables, tolerance: str = "0.01"
) -> DataFrame:
    """Return orders whose subtotal is null or differs from their line sum by over `tolerance`."""
    line_totals = (
        tables["order_detail"]
        .groupBy("sales_order_id")
        .agg(F.sum("line_total").alias("lines_total"), F.count("*").alias("line_count"))
    )
    exceeds_tolerance = F.abs("difference") > F.lit(tolerance).cast("decimal(38,6)")
    return (
        tables["order_header"]
        .select("sales_order_id", "sub_total")
        .join(line_totals, "sales_order_id", "left")
        .fillna(0, ["lines_total", "line_count"])
        .withColumn("difference", F.col("sub_total") - F.col("lines_total"))
        .filter(F.isnull("difference") | exceeds_tolerance)
    )


def build_report(tables: SalesTables, table_names: Sequence[str]) -> DataFrame:
    """Combine the source, range and foreign key findings for the given tables in one schema."""
    rules = [rule for rule in RANGE_RULES if rule.table in table_names]
    foreign_keys = [
        fk
        for fk in FOREIGN_KEYS
        if fk.child in table_names and fk.parent in table_names
    ]
    findings = [validate_sources(tables.pick(table_names)).drop("row_count")]
    if rules:
        range_results = check_ranges(tables, rules)
        findings.append(
            _to_findings(range_results, "out_of_range", "violations", "column_name")
        )
    if foreign_keys:
        orphan_counts = orphans(tables, foreign_keys).withColumnRenamed(
            "child_table", "table_name"
        )
        findings.append(
            _to_findings(orphan_counts, "orphans", "orphan_rows", "key_column")
        )
    return union_all(findings)


def with_severity(findings: DataFrame) -> DataFrame:
    """Add `severity`: 'error' for an empty table, 'warning' for other violations, otherwise 'ok'."""
    severity = F.when(F.col("violations") == 0, "ok").when(
        F.col("check_name") == "empty", "error"
    )
    return findings.withColumn("severity", severity.otherwise("warning"))


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.selectExpr(f"{quote_literal(table_name)} AS table_name", "*")


def _to_findings(
    df: DataFrame, check_name: str, count_col: str, name_col: str | None = None
) -> DataFrame:
    return with_severity(
        df.selectExpr(
            "table_name",
            f"{quote_literal(check_name)} AS check_name",
            f"{name_col or quote_literal(WHOLE_TABLE)} AS column_name",
            f"{count_col} AS violations",
        )
    )


def _aggregate_value_counts(stacked: DataFrame) -> DataFrame:
    """Compute partial counts over disjoint groups of values, so distinct counts are additive too."""
    if stacked.schema["value"].dataType == LongType():
        group_key = bitmap_bucket("value")
        distinct_count = count_distinct_in_bucket("value")
    else:
        group_key = F.col("value")
        distinct_count = F.least(F.count("value"), F.lit(1))
    partial_counts = stacked.groupBy("number", group_key.alias("group")).agg(
        F.count("*").alias("row_count"),
        (F.count("*") - F.count("value")).alias("null_count"),
        distinct_count.alias("distinct_count"),
    )
    return partial_counts.drop("group")


def _rename_by_position(df: DataFrame) -> DataFrame:
    """Rename columns by position to avoid name collisions with helper columns."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def _with_id_block(df: DataFrame) -> DataFrame:
    """Add `_id` (the first column if integral, else a row hash) and its bitmap bucket, `_block`."""
    if isinstance(df.schema[0].dataType, IntegralType):
        row_id = F.coalesce(df[0].cast("long"), F.lit(0))
    else:
        row_id = F.xxhash64(
            F.lit(0), *(name for name, dtype in df.dtypes if "map<" not in dtype)
        )
    return df.withColumn("_id", row_id).withColumn("_block", bitmap_bucket("_id"))


def _find_blocks_with_duplicates(df: DataFrame) -> DataFrame:
    duplicate_count = F.count("*") - count_distinct_in_bucket("_id")
    return (
        df.groupBy("_block").agg(duplicate_count.alias("repeats")).filter("repeats > 0")
    )


def _check_table_completeness(df: DataFrame) -> DataFrame:
    checks = [("empty", WHOLE_TABLE, "bigint(count(*) = 0)")]
    for column in df.columns:
        checks.append(("nulls", column, f"count(*) - count({identifier(column)})"))
        if column in NON_NEGATIVE_COLUMNS and isinstance(
            df.schema[column].dataType, NumericType
        ):
            checks.append(("negative", column, f"count_if({identifier(column)} < 0)"))
    result_structs = ", ".join(
        f"struct({quote_literal(check)}, {quote_literal(column)}, {expr})"
        for check, column, expr in checks
    )
    return df.selectExpr(
        f"array({result_structs}) AS results", "count(*) AS row_count"
    ).selectExpr(
        "inline(results) AS (check_name, column_name, violations)", "row_count"
    )


def _count_duplicate_rows(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    key_counts = df.groupBy(*map(identifier, key_columns)).agg(
        F.count("*").alias("_copies")
    )
    return key_counts.agg(
        sum_or_zero("_copies").alias("row_count"),
        sum_or_zero(F.col("_copies") - 1).alias("surplus"),
    )


def _check_table_ranges(df: DataFrame, rules: Sequence[RangeRule]) -> DataFrame:
    result_structs = [
        F.struct(
            F.lit(rule.column).alias("column_name"),
            F.count(rule.column).alias("checked"),
            F.count_if(rule.is_broken()).alias("violations"),
            F.min(F.when(rule.is_broken(), df[0])).alias("first_bad_id"),
        )
        for rule in rules
    ]
    return df.agg(F.array(result_structs).alias("results")).select(F.inline("results"))


def _count_orphans(
    tables: SalesTables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Count orphans with one aggregation over both tables' keys, avoiding join skew on hot keys."""
    first_fk = foreign_keys[0]
    count_cols = {first_fk.child: "left_rows", first_fk.parent: "right_rows"}
    keys = union_all(
        tables[table]
        .selectExpr(first_fk.key, *flags)
        .toDF("key", "left_rows", "right_rows")
        for table, flags in (
            (first_fk.child, ("1", "0")),
            (first_fk.parent, ("0", "1")),
        )
    )
    key_counts = keys.groupBy("key").agg(
        *[F.sum(side).alias(side) for side in keys.columns[1:]]
    )

    def build_result(fk: ForeignKey) -> Column:
        child_count = F.col(count_cols[fk.child])
        parent_count = F.col(count_cols[fk.parent])
        is_orphan = F.isnotnull("key") & (parent_count == 0)
        return F.struct(
            F.lit(fk.child).alias("child_table"),
            F.lit(fk.parent).alias("parent_table"),
            F.lit(fk.key).alias("key_column"),
            sum_or_zero(child_count).alias("child_rows"),
            sum_or_zero(F.when(F.isnull("key"), child_count)).alias("null_keys"),
            sum_or_zero(F.when(is_orphan, child_count)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )

    return key_counts.agg(
        F.array(*map(build_result, foreign_keys)).alias("results")
    ).select(F.inline("results"))
