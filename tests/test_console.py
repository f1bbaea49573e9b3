"""Tests for read-only enforcement in the SQL console."""

import uuid
from itertools import product

import pytest

from riglake.console import (
    RefusedStatementError,
    UnsafeStatementError,
    register_temp_views,
    report_statements,
    run_statement,
)
from riglake.plans import marts
from tests.support import sample_data_dir, collect_tuples


def test_only_single_read_only_statements_run(spark):
    register_temp_views({"numbers": spark.range(60_000)})
    expected_outcomes = {
        "\n select n.id, n.id FROM numbers n;": ("ok", 60_000, 50_000, "id,id"),
        "SELECT * FROM numbers WHERE id < 0": ("ok", 0, 0, "id"),
        "describe numbers": ("ok", 1, 1, "col_name,data_type,comment"),
        "EXPLAIN DROP VIEW numbers": ("ok", 1, 1, "plan"),
        "\t": ("empty", None, None, None),
        "DROP VIEW numbers": ("refused", None, None, None),
        "/* SELECT */ DROP VIEW numbers": ("refused", None, None, None),
        "SELECT 1; DROP VIEW numbers": ("error", None, None, None),
        "SELECT 1 / (id - 59999) FROM numbers": ("error", None, None, None),
        "SELECT '; {braces}' AS text": ("ok", 1, 1, "text"),
    }
    report = collect_tuples(report_statements(spark, list(expected_outcomes)))
    assert [row[1:] for row in report] == list(expected_outcomes.values())
    assert spark.table("numbers").count() == 60_000


def test_parameters_bind_as_literals_and_row_limit_is_optional(spark):
    injection_payload = "x' OR '1'='1"
    assert collect_tuples(
        run_statement(spark, "SELECT :name", parameters={"name": injection_payload})
    ) == [(injection_payload,)]
    assert run_statement(spark, "SELECT * FROM range(10)", max_rows=3).count() == 3
    with pytest.raises(RefusedStatementError):
        run_statement(spark, "SET spark.sql.ansi.enabled = false")


def test_view_can_be_queried_by_name(spark):
    operators_df = marts.dim_operators(spark, sample_data_dir("sf0.001"))
    assert collect_tuples(
        run_statement(spark, "SELECT * FROM dim_operators")
    ) == collect_tuples(operators_df)


def test_unsafe_statements_are_rejected_without_side_effects(spark):
    # The malicious statements are synthetic test inputs.
    table = f"test_{uuid.uuid4().hex}"
    spark.range(3).write.saveAsTable(table)
    register_temp_views({"numbers": spark.range(3)})
    mutations = (
        "DROP VIEW numbers",
        f"INSERT INTO {table} VALUES (9)",
        "SET probe = 1",
    )
    unsafe_statements = [
        f"explain {mode} EXECUTE{separator}immediate '{mutation}'"
        for mode, separator, mutation in product(
            ("", "EXTENDED", "COST"), (" ", "/* a /* b */ c */", "-- a\n"), mutations
        )
    ]
    reflect_args = "('java.lang.System', 'setProperty', 'probe', '1')"
    unsafe_statements += [
        f"SELECT {name}{reflect_args}"
        for name in (
            "reflect",
            "`Try_Reflect` ",
            "java_method/**/",
            "IDENTIFIER('re' 'flect')",
        )
    ]
    unsafe_statements += [
        f"SELECT * FROM (WITH a AS (SELECT reflect{reflect_args}) SELECT * FROM a)",
        "SELECT TRANSFORM(id) USING 'cat' FROM numbers",
        "SELECT '${spark.master}'",
        "EXPLAIN FORMATTED CALL tidy()",
    ]
    for statement in unsafe_statements:
        with pytest.raises(UnsafeStatementError):
            run_statement(spark, statement)
    safe_statements = [
        "EXPLAIN SELECT * FROM numbers",
        "SELECT 'EXECUTE IMMEDIATE reflect(' AS reflect, 1 AS call",
    ]
    outcomes = [
        outcome
        for _, outcome in collect_tuples(
            report_statements(spark, unsafe_statements + safe_statements),
            "statement_no",
            "outcome",
        )
    ]
    assert outcomes == ["error"] * len(unsafe_statements) + ["ok"] * 2
    assert spark.table("numbers").count() == spark.table(table).count() == 3
    assert (
        spark.conf.get("probe", None) is None
        and spark._jvm.System.getProperty("probe") is None
    )
