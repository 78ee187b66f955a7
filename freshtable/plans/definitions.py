"""Job definitions: which topics a refresh job reads and who handles them.

A job reads the topics ``<topic_prefix>.<table>`` of every table its handlers
claim, cuts each table's records into count-or-time batches and calls the
table's handler with them.  Definitions are checked before anything starts:
every problem found is reported at once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

START_MODES = ("earliest", "latest", "resume")
ERROR_POLICIES = ("quarantine", "fail")

# Database dialects a job can read from or write to, with their JDBC URL form.
DIALECTS = {
    "mysql": "jdbc:mysql://{host}:{port}/{database}",
    "postgresql": "jdbc:postgresql://{host}:{port}/{database}",
    "derby": "jdbc:derby:{database}",
}


class JobDefinitionError(ValueError):
    """A job definition that must not start; ``problems`` lists every reason."""

    def __init__(self, problems: Sequence[str]):
        super().__init__("; ".join(problems))
        self.problems = list(problems)


@dataclass(frozen=True)
class Database:
    """Where a job reads its source rows or writes its targets."""

    dialect: str
    host: str = ""
    port: int = 0
    database: str = ""
    schema: str | None = None
    user: str | None = None
    password: str | None = field(default=None, repr=False)

    def url(self) -> str:
        template = DIALECTS[self.dialect]
        url = template.format(host=self.host, port=self.port, database=self.database)
        if self.dialect == "postgresql" and self.schema:
            url += f"?currentSchema={self.schema}"
        return url


@dataclass(frozen=True)
class Handler:
    """User logic for the batches of one or more tables.

    ``process(batch, context)`` receives the records of exactly one table.
    When batches are cut (streams), a batch row is a record (``table_name``,
    ``kpartition``, ``koffset``, ``arrival_ts``, ``id``, ``window_start``,
    ``batch_no``); when the whole input is one batch, a row is a changed key
    (``table_name``, ``id``, ``records``: the messages behind it).  It is
    never called with an empty batch.

    ``check(batch)``, when given, returns the batches the handler refuses as
    rows of batch key columns plus ``error``; it is a DataFrame operation, so
    refusing batches costs one distributed pass instead of a job per batch.
    """

    name: str
    tables: tuple[str, ...]
    process: Callable[[DataFrame, object], None]
    check: Callable[[DataFrame], DataFrame] | None = None


@dataclass(frozen=True)
class JobDefinition:
    name: str
    topic_prefix: str
    handlers: tuple[Handler, ...]
    mode: str = "latest"
    version: str = "v1"
    window_seconds: int = 10
    max_count: int = 100
    on_error: str = "quarantine"
    source: Database | None = None
    sink: Database | None = None

    def problems(self) -> list[str]:
        """Every reason this definition must not start (empty when fine)."""
        found = []
        claims: dict[str, list[str]] = {}
        for handler in self.handlers:
            if not handler.tables:
                found.append(f"handler {handler.name} claims no table")
            for table in handler.tables:
                claims.setdefault(table, []).append(handler.name)
        for table, names in sorted(claims.items()):
            if len(names) > 1:
                found.append(f"table {table} is claimed by {', '.join(names)}")
        if self.mode not in START_MODES:
            found.append(f"unknown start mode {self.mode!r}; use one of {', '.join(START_MODES)}")
        if self.on_error not in ERROR_POLICIES:
            found.append(f"unknown error policy {self.on_error!r}")
        for role, db in (("source", self.source), ("sink", self.sink)):
            if db is not None and db.dialect not in DIALECTS:
                found.append(f"unknown {role} dialect {db.dialect!r}")
        if self.window_seconds <= 0 or self.max_count <= 0:
            found.append("window_seconds and max_count must be positive")
        if not self.topic_prefix:
            found.append("empty topic prefix")
        return found

    def validate(self) -> JobDefinition:
        problems = self.problems()
        if problems:
            raise JobDefinitionError(problems)
        return self

    def routes(self) -> dict[str, Handler]:
        """Table name to handler, after validation."""
        self.validate()
        return {t: h for h in self.handlers for t in h.tables}

    @property
    def consumer_group(self) -> str:
        """``<job name>.<version>``: the progress of one version of the job."""
        return f"{self.name}.{self.version}"


def validate_all(definitions: Sequence[JobDefinition]) -> None:
    """Check several jobs that run side by side; names must differ too."""
    problems = []
    seen = set()
    for d in definitions:
        problems += [f"{d.name}: {p}" for p in d.problems()]
        if d.consumer_group in seen:
            problems.append(f"two jobs share consumer group {d.consumer_group}")
        seen.add(d.consumer_group)
    if problems:
        raise JobDefinitionError(problems)
