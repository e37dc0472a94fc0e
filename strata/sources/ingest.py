"""Multi-table ingest: extract each source table and land it as a Parquet snapshot.

Each table is tried independently, and several tables are extracted at once
(``spark.strata.parallelWrites``).  A connection error is retried at once (or
after ``delay_seconds``) up to ``max_attempts`` attempts in total; a login error
or any other error ends that table after the failing attempt.  Because Spark is
lazy, an attempt covers both the read and the write that forces it.

* Independent mode (default): every table that extracted is published; a table that
  fails to extract or to land keeps its previous snapshot and stops no other.
* All-or-nothing mode: every table is attempted, and snapshots are published
  only if all of them extracted; otherwise, or if one cannot be put in place, none
  is replaced.

The result is a small status table with one row per table, so failures are data
rather than log lines; ``raise_on_failure`` turns them into an exception with the last
error of each failed table.  The run log holds these too, and a table beside it every
attempt with its outcome and the error's own text.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.sources.landing import (
    StagedSnapshot,
    discard_snapshot,
    publish_snapshots,
    snapshot_path,
    stage_snapshot,
)
from strata.sources.parallel import run_concurrently
from strata.sources.runlog import append_attempts, append_run_log

CONNECTION_ERROR = "connection_error"
LOGIN_ERROR = "login_error"
OTHER_ERROR = "other_error"
LANDING_ERROR = "landing_error"
OK = "ok"

DEFAULT_MAX_ATTEMPTS = 5

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("landed", T.BooleanType(), False),
        T.StructField("attempts", T.IntegerType(), False),
        T.StructField("row_count", T.LongType(), True),
    ]
)

ALL_OR_NOTHING_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("extracted", T.BooleanType(), False),
        T.StructField("attempts", T.IntegerType(), False),
        T.StructField("landed", T.BooleanType(), False),
    ]
)


class SourceConnectionError(ConnectionError):
    """The source could not be reached; worth retrying."""


class SourceLoginError(PermissionError):
    """The source refused the credentials; retrying will not help."""


class IngestFailed(RuntimeError):
    """Raised on request when at least one table did not land."""


# SQLSTATE classes of the JDBC standard: 08 connection exception, 28 invalid
# authorization specification.
_SQLSTATE_KINDS = {"08": CONNECTION_ERROR, "28": LOGIN_ERROR}


# Exception class names that mark connection and login failures when a driver
# reports no SQLSTATE.
_CONNECTION_NAMES = (
    "java.net.ConnectException",
    "java.net.SocketTimeoutException",
    "java.net.UnknownHostException",
    "SQLNonTransientConnectionException",
    "SQLTransientConnectionException",
)
_LOGIN_NAMES = ("SQLInvalidAuthorizationSpecException",)


def _java_chain(exc: BaseException):
    java = getattr(exc, "java_exception", None)
    seen = 0
    while java is not None and seen < 32:
        yield java
        java = java.getCause()
        seen += 1


def _kind_of_state(state) -> str | None:
    return _SQLSTATE_KINDS.get(str(state)[:2]) if state else None


def classify_error(exc: BaseException) -> str:
    """Classify an extract failure as connection, login or other.

    In order: Python ``PermissionError`` is a login error and ``ConnectionError``
    or ``TimeoutError`` a connection error; a SQLSTATE of class 08 (connection)
    or 28 (authorization), from a PySpark error or a ``java.sql.SQLException``
    anywhere in the JVM cause chain; finally the JDBC exception class names of
    connection and login failures in the error text.  Drivers differ, so the
    ingest functions accept another classifier.
    """
    chain: list[BaseException] = []
    e: BaseException | None = exc
    while e is not None and e not in chain and len(chain) < 32:
        chain.append(e)
        e = e.__cause__ or e.__context__
    for item in chain:
        if isinstance(item, PermissionError):
            return LOGIN_ERROR
        if isinstance(item, (ConnectionError, TimeoutError)):
            return CONNECTION_ERROR
    for item in chain:
        getter = getattr(item, "getSqlState", None)
        if callable(getter):
            try:
                kind = _kind_of_state(getter())
            except Exception:
                kind = None
            if kind:
                return kind
        for java in _java_chain(item):
            try:
                kind = _kind_of_state(java.getSQLState()) if hasattr(java, "getSQLState") else None
            except Exception:
                kind = None
            if kind:
                return kind
    text = " ".join(str(item) for item in chain)
    if any(name in text for name in _LOGIN_NAMES):
        return LOGIN_ERROR
    if any(name in text for name in _CONNECTION_NAMES):
        return CONNECTION_ERROR
    return OTHER_ERROR


@dataclass(frozen=True)
class Attempt:
    """One attempt at a table: its outcome, and the rows it landed or the error's own text."""

    outcome: str
    row_count: int | None = None
    message: str | None = None


@dataclass(frozen=True)
class Attempted:
    """How the extract of one table ended: staged rows, or the last error."""

    table: str
    staged: StagedSnapshot | None
    error: str | None
    history: tuple[Attempt, ...]

    @property
    def attempts(self) -> int:
        return len(self.history)

    def not_landed(self, exc: BaseException) -> Attempted:
        """The same attempts when the staged rows could not be put in place."""
        last = Attempt(LANDING_ERROR, None, str(exc))
        return replace(self, staged=None, error=_reason(exc), history=(*self.history[:-1], last))


def _reason(exc: BaseException) -> str:
    return f"{type(exc).__name__}: {exc}"


def _failed(what: str, errors: Mapping[str, str | None]) -> IngestFailed:
    return IngestFailed(f"tables not {what}: " + "; ".join(f"{t} ({e})" for t, e in errors.items()))


def extract_with_retry(
    table: str,
    extract: Callable[[], DataFrame],
    path: str,
    *,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    delay_seconds: float = 0.0,
    classify: Callable[[BaseException], str] = classify_error,
) -> Attempted:
    """Extract ``table`` into a staged snapshot for ``path``, retrying connection errors."""
    history: list[Attempt] = []
    while True:
        try:
            staged = stage_snapshot(extract(), path)
            return Attempted(table, staged, None, (*history, Attempt(OK, staged.row_count)))
        except Exception as exc:
            outcome = classify(exc)
            history.append(Attempt(outcome, None, str(exc)))
            if outcome == CONNECTION_ERROR and len(history) < max_attempts:
                if delay_seconds > 0:
                    time.sleep(delay_seconds)
                continue
            return Attempted(table, None, _reason(exc), tuple(history))


def _log_attempts(spark: SparkSession, run_log: str, results: Sequence[Attempted], run_id: str) -> None:
    rows = [
        (r.table, number, a.outcome, a.row_count, a.message)
        for r in results
        for number, a in enumerate(r.history, 1)
    ]
    append_attempts(spark, run_log, rows, run_id)


def ingest_tables(
    spark: SparkSession,
    extracts: Mapping[str, Callable[[], DataFrame]],
    landing: str,
    *,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    delay_seconds: float = 0.0,
    classify: Callable[[BaseException], str] = classify_error,
    raise_on_failure: bool = False,
    run_log: str | None = None,
    publish: Callable[[SparkSession, Sequence[StagedSnapshot]], None] = publish_snapshots,
) -> DataFrame:
    """Land each table independently; return ``(table_name, landed, attempts, row_count)``.

    ``extracts`` maps a lower-case table name to a function returning its source
    DataFrame.  ``row_count`` is the number of rows landed, NULL when not landed.
    With ``run_log``, the statuses are also appended to that run-log table, and every
    attempt to the table beside it.  ``publish`` puts the extracted rows in place; if it
    fails, the table does not land and keeps its previous snapshot.
    """

    def land(table: str, extract: Callable[[], DataFrame]) -> Attempted:
        result = extract_with_retry(
            table,
            extract,
            snapshot_path(landing, table),
            max_attempts=max_attempts,
            delay_seconds=delay_seconds,
            classify=classify,
        )
        if result.staged is None:
            return result
        try:
            publish(spark, [result.staged])
        except Exception as exc:
            discard_snapshot(spark, result.staged)
            return result.not_landed(exc)
        return result

    results = [
        result
        for _, result in run_concurrently(
            spark, [(t, lambda t=t, fn=fn: land(t, fn)) for t, fn in extracts.items()]
        )
    ]
    rows = [
        (r.table, r.staged is not None, r.attempts, r.staged.row_count if r.staged else None, r.error)
        for r in results
    ]
    if run_log is not None:
        run_id = append_run_log(spark, run_log, "ingest", [("landing", *row) for row in rows])
        _log_attempts(spark, run_log, results, run_id)
    if raise_on_failure and not all(r[1] for r in rows):
        raise _failed("landed", {r[0]: r[4] for r in rows if not r[1]})
    return spark.createDataFrame([r[:4] for r in rows], STATUS_SCHEMA)


def ingest_all_or_nothing(
    spark: SparkSession,
    extracts: Mapping[str, Callable[[], DataFrame]],
    landing: str,
    *,
    max_attempts: int = DEFAULT_MAX_ATTEMPTS,
    delay_seconds: float = 0.0,
    classify: Callable[[BaseException], str] = classify_error,
    raise_on_failure: bool = False,
    run_log: str | None = None,
) -> DataFrame:
    """Land every table only if all of them extract; otherwise land none.

    Returns ``(table_name, extracted, attempts, landed)``.  All tables are
    attempted even after one fails, so the status shows every problem at once.
    """
    results: list[Attempted] = [
        attempted
        for _, attempted in run_concurrently(
            spark,
            [
                (
                    table,
                    lambda table=table, extract=extract: extract_with_retry(
                        table,
                        extract,
                        snapshot_path(landing, table),
                        max_attempts=max_attempts,
                        delay_seconds=delay_seconds,
                        classify=classify,
                    ),
                )
                for table, extract in extracts.items()
            ],
        )
    ]
    failed: list[Attempted] = []
    errors = {r.table: r.error for r in results if r.staged is None}
    staged = [r.staged for r in results if r.staged is not None]
    if errors:
        for snapshot in staged:
            discard_snapshot(spark, snapshot)
    else:
        try:
            publish_snapshots(spark, staged)
        except Exception as exc:
            errors = {r.table: _reason(exc) for r in results}
            failed = [r.not_landed(exc) for r in results]
    ok = not errors
    if run_log is not None:
        run_id = append_run_log(
            spark,
            run_log,
            "ingest_all_or_nothing",
            [
                ("landing", r.table, ok, r.attempts, r.staged.row_count if ok else None, errors.get(r.table))
                for r in results
            ],
        )
        _log_attempts(spark, run_log, failed or results, run_id)
    if raise_on_failure and not ok:
        raise _failed("landed", errors)
    rows = [(r.table, r.staged is not None, r.attempts, ok) for r in results]
    return spark.createDataFrame(rows, ALL_OR_NOTHING_SCHEMA)


def source_extracts(
    spark: SparkSession, source, tables: Sequence[str]
) -> dict[str, Callable[[], DataFrame]]:
    """Extract functions for ``tables`` of a source (``JdbcSource`` or ``ParquetSource``)."""
    return {t.lower(): (lambda t=t: source.read(spark, t)) for t in tables}
