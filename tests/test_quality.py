"""Tests for data quality checks, using arbitrary schemas and deliberately invalid rows."""

from salesloom.operators import quality
from tests.comparing import assert_same_rows
from tests.rows import lines, order, tables


def test_distinct_id_counts_are_exact_across_block_boundaries_and_signs(spark):
    ids = [-(2**63), -65, -64, -1, 0, 31, 32, 63, 64, 2**32, 2**63 - 1]
    df = spark.createDataFrame(
        [(key,) for key in [*ids, None, None, -1, 63]], "id long"
    )
    assert quality.profile_columns({"ids": df}).collect() == [("ids", "id", 15, 2, 11)]
    assert quality.duplicate_rows({"ids": df}).collect() == [("ids", 3)]


def test_checks_support_table_without_id_and_with_special_characters_in_names(spark):
    rows = [("a", None), ("a", None), ("A", None), ("a ", ""), (None, "a")]
    dfs = {"it's": spark.createDataFrame(rows, "`first name` string, `a.b` string")}
    assert_same_rows(
        quality.profile_columns(dfs),
        [("it's", "first name", 5, 1, 3), ("it's", "a.b", 5, 3, 2)],
    )
    assert_same_rows(
        quality.validate_sources(dfs).select("check_name", "column_name", "violations"),
        [
            ("empty", "*", 0),
            ("duplicate_rows", "*", 1),
            ("nulls", "first name", 1),
            ("nulls", "a.b", 3),
        ],
    )


def test_range_bounds_are_inclusive_and_nulls_are_not_violations(spark):
    sales_tables = tables(
        spark, order_detail=lines(*[(1, 1, total) for total in (None, 0, 5, 6, -1)])
    )
    rule = quality.RangeRule("order_detail", "line_total", minimum=0, maximum=5)
    assert quality.check_ranges(sales_tables, [rule]).first()[2:] == (4, 2, 3)


def test_null_keys_are_reported_separately_from_orphans(spark):
    line_rows = lines((1, 1), (1, 1), (None, 1), (404, 1), (404, 1))
    sales_tables = tables(
        spark, order_header=[order(1), order(2)], order_detail=line_rows
    )
    foreign_keys = [fk for fk in quality.FOREIGN_KEYS if fk.key == "sales_order_id"]
    assert_same_rows(
        quality.orphans(sales_tables, foreign_keys).drop("parent_table", "key_column"),
        [("order_detail", 5, 1, 2, 1), ("order_header", 2, 0, 1, 1)],
    )


def test_order_total_difference_of_exactly_one_cent_is_within_tolerance(spark):
    sales_tables = tables(
        spark,
        order_header=[order(1, sub_total=10), order(2, sub_total=10), order(3)],
        order_detail=lines((1, 1, "9.99"), (2, 1, "9.989999")),
    )
    assert {
        row[0] for row in quality.find_order_total_mismatches(sales_tables).collect()
    } == {2, 3}
