"""Read-only SQL over the lake, the stored tables and the BI views."""

import logging
from collections.abc import Mapping, Sequence
from itertools import dropwhile, pairwise
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, octet_length, struct

from riglake.operators.rows import create_local_df
from riglake.schemas import SAMPLE_TABLES

log = logging.getLogger(__name__)

# A statement must start with one of these keywords (case-insensitive).
READ_ONLY_KEYWORDS = ("SELECT", "SHOW", "DESCRIBE", "EXPLAIN")
# Maximum number of rows a BI dashboard fetches per statement.
BI_ROW_LIMIT = 50_000

# Registered views by namespace. Each can be queried by its qualified or unqualified name.
NAMESPACES = {
    "robotics": SAMPLE_TABLES,
    "public": (
        "catalog_sessions",
        "catalog_cameras",
        "catalog_trackers",
        "sessions_full",
    ),
    "staging": ("stage_kafka_sessions", "stage_session_stats", "stage_operators"),
    "bi": (
        "dim_operators",
        "fact_capture_sessions",
        "operator_activity_daily",
        "rig_activity_daily",
    ),
}

# Functions that call arbitrary Java methods, plus the IDENTIFIER clause, which could build their names dynamically.
_UNSAFE_CALLS = {"REFLECT", "TRY_REFLECT", "JAVA_METHOD", "IDENTIFIER"}
_EXPLAIN_KEYWORDS = {"EXPLAIN", "LOGICAL", "FORMATTED", "EXTENDED", "CODEGEN", "COST"}


class EmptyStatementError(ValueError):
    """The statement is blank."""


class RefusedStatementError(PermissionError):
    """The statement does not start with a read-only keyword and was not run."""


class UnsafeStatementError(PermissionError):
    """The statement starts with a read-only keyword but could have side effects, and was rejected before analysis."""


def register_temp_views(datasets: Mapping[str, DataFrame]) -> None:
    """Register each DataFrame as a temporary view, replacing any existing view of the same name."""
    for name, df in datasets.items():
        df.createOrReplaceTempView(name)


def register_temp_view(name: str, df: DataFrame) -> DataFrame:
    """Register a DataFrame as a temporary view and return it."""
    register_temp_views({name: df})
    return df


def run_statement(
    spark: SparkSession,
    statement: str,
    *,
    parameters: dict[str, object] | None = None,
    max_rows: int | None = None,
) -> DataFrame:
    """Run a single read-only statement, binding ``:name`` markers to values from ``parameters``.

    Spark's own parser rejects a second statement after a semicolon. Nested statements, procedures, scripts and
    Java calls are rejected before Spark analyses the SQL, because analysis alone would execute some of them, even
    under EXPLAIN. A SELECT can still read anything the Spark session has access to.
    """
    sql_text = statement.strip()
    if not sql_text:
        raise EmptyStatementError("the statement is empty")
    if not sql_text.upper().startswith(READ_ONLY_KEYWORDS):
        raise RefusedStatementError(
            f"a statement must start with one of {', '.join(READ_ONLY_KEYWORDS)}"
        )
    if (
        spark._jvm.org.apache.spark.sql.internal.VariableSubstitution().substitute(
            sql_text
        )
        != sql_text
    ):
        raise UnsafeStatementError("a statement must not be put together from settings")
    tokens = _tokenize(spark, sql_text)
    words = [token.word for token in tokens]
    _validate_statement_safety(words)
    match [word for word in words if word != ";"]:
        case [
            "SHOW",
            "TABLES" | "VIEWS",
            "IN" | "FROM",
            name,
        ] if views := _list_registered_views(spark, name):
            view_rows = [(name.lower(), view, True) for view in sorted(views)]
            result_df = create_local_df(
                spark,
                view_rows,
                "namespace string, tableName string, isTemporary boolean",
            )
        case _:
            result_df = spark.sql(
                _strip_namespaces(spark, sql_text, tokens), args=parameters
            )
    return result_df if max_rows is None else result_df.limit(max_rows)


class _Token(NamedTuple):
    word: str
    start: int


def _tokenize(spark: SparkSession, sql_text: str) -> list[_Token]:
    """Split a statement into upper-case tokens using Spark's lexer, dropping comments and backticks."""
    jvm = spark._jvm
    parser = jvm.org.apache.spark.sql.catalyst.parser
    antlr = jvm.org.antlr.v4.runtime
    lexer = parser.SqlBaseLexer(
        parser.UpperCaseCharStream(antlr.CharStreams.fromString(sql_text))
    )
    visible_tokens = (
        token for token in lexer.getAllTokens() if token.getChannel() == 0
    )
    return [
        _Token(token.getText().upper().strip("`"), token.getStartIndex())
        for token in visible_tokens
    ]


def _validate_statement_safety(words: Sequence[str]) -> None:
    if next(dropwhile(_EXPLAIN_KEYWORDS.__contains__, words), None) == "CALL":
        raise UnsafeStatementError("a statement must not call a procedure")
    for word, next_word in pairwise(words):
        calls_java = word.strip('"') in _UNSAFE_CALLS and next_word == "("
        runs_script = word == "USING" and next_word.endswith(("'", '"', ":", "?"))
        if calls_java or runs_script or (word, next_word) == ("EXECUTE", "IMMEDIATE"):
            raise UnsafeStatementError(f"a statement must not hold {word} {next_word}")


def _list_registered_views(spark: SparkSession, namespace: str) -> list[str]:
    return [
        name
        for name in NAMESPACES.get(namespace.lower(), ())
        if spark.catalog.tableExists(name)
    ]


def _strip_namespaces(
    spark: SparkSession, sql_text: str, tokens: Sequence[_Token]
) -> str:
    """Replace namespace qualifiers on registered views with spaces, as temporary views cannot have a namespace."""
    for namespace, dot, name in zip(tokens, tokens[1:], tokens[2:]):
        if dot.word == "." and name.word.lower() in _list_registered_views(
            spark, namespace.word
        ):
            sql_text = (
                sql_text[: namespace.start].ljust(name.start) + sql_text[name.start :]
            )
    return sql_text


def report_statements(spark: SparkSession, statements: Sequence[str]) -> DataFrame:
    """Run the statements in order and report each outcome, continuing after failures."""
    return create_local_df(
        spark,
        [
            (statement_no, *_run_and_summarize(spark, statement))
            for statement_no, statement in enumerate(statements, 1)
        ],
        "statement_no int, outcome string, row_count bigint, bi_row_count bigint, column_names string",
    )


def _run_and_summarize(
    spark: SparkSession, statement: str
) -> tuple[str, int | None, int | None, str | None]:
    try:
        result_df = run_statement(spark, statement)
        row_count = _evaluate_and_count(result_df)
    except EmptyStatementError:
        return "empty", None, None, None
    except RefusedStatementError:
        return "refused", None, None, None
    except (UnsafeStatementError, PySparkException, Py4JJavaError) as error:
        log.info("%r failed: %s", statement, error)
        return "error", None, None, None
    return "ok", row_count, min(row_count, BI_ROW_LIMIT), ",".join(result_df.columns)


def _evaluate_and_count(df: DataFrame) -> int:
    """Evaluate every column and count the rows. ``count`` alone would prune the columns and hide their errors."""
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    return renamed_df.agg(
        count("*"), F.max(octet_length(struct("*").cast("string")))
    ).first()[0]
