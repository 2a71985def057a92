"""Declarative feed specifications: the columns, keys and validation rules that the jobs need for a table.

A spec holds no Spark objects, so it can be a module constant or be loaded from a TOML file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Self

from pyspark.sql.types import StructType

CORRUPT_RECORD = "_corrupt_record"
REASON_SEPARATOR = ", "
PROVENANCE_COLUMNS = {
    "ingested_at": "timestamp",
    "source_file": "string",
    "snapshot_date": "date",
}

_IDENTIFIER = re.compile(r"[A-Za-z][A-Za-z0-9_]*")
_RESERVED_COLUMNS = {
    *PROVENANCE_COLUMNS,
    "reject_reason",
    "event_date",
    "valid_from",
    "valid_to",
    "is_current",
}


def typed_name(column: str) -> str:
    """Return the name of the column holding a raw column's parsed value during validation and in quarantine."""
    return f"{column}_c"


def _build_schema(columns: Mapping[str, str]) -> StructType:
    return StructType.fromDDL(
        ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())
    )


@dataclass(frozen=True)
class Rule:
    """A validation rule. Rows that fail it are quarantined with ``reason``.

    ``fails_when`` is a Spark SQL predicate over the raw columns and their ``<name>_c`` typed copies.
    A null result passes. ``requires`` names a column without which every row fails the rule.
    """

    reason: str
    fails_when: str
    requires: str | None = None

    def __post_init__(self) -> None:
        if not self.reason or REASON_SEPARATOR in self.reason:
            raise ValueError(
                f"a reason must be non-empty and free of {REASON_SEPARATOR!r}: {self.reason!r}"
            )


def required(column: str) -> Rule:
    """Reject a null value. Empty strings pass."""
    return Rule(f"null {column}", f"`{column}` IS NULL", requires=column)


def readable(column: str) -> Rule:
    """Reject a value that is null or cannot be parsed as the column's type."""
    return Rule(f"invalid {column}", f"`{typed_name(column)}` IS NULL", requires=column)


def positive(column: str) -> Rule:
    """Reject a parsed value of zero or less."""
    return Rule(f"{column} <= 0", f"`{typed_name(column)}` <= 0")


def not_negative(column: str) -> Rule:
    """Reject a parsed value below zero."""
    return Rule(f"{column} < 0", f"`{typed_name(column)}` < 0")


@dataclass(frozen=True, kw_only=True)
class Feed:
    """Base specification for fact and dimension feeds.

    ``columns`` maps each source column, in order, to its Spark SQL type in Silver.
    """

    name: str
    columns: Mapping[str, str]
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()

    def __post_init__(self) -> None:
        for name in (self.name, *self.columns):
            if not _IDENTIFIER.fullmatch(name):
                raise ValueError(f"{name!r} is not a plain identifier")
        reserved_names = _RESERVED_COLUMNS | {
            typed_name(name).lower() for name in self.typed_columns
        }
        if conflicts := [
            name for name in self.columns if name.lower() in reserved_names
        ]:
            raise ValueError(
                f"feed {self.name} uses names that the jobs add themselves: {conflicts}"
            )
        self._expect_columns("key", self.key)

    def _expect_columns(
        self, role: str, names: tuple[str, ...], dtype: str | None = None
    ) -> None:
        if not names:
            raise ValueError(f"feed {self.name} needs a {role}")
        for name in names:
            if name not in self.columns:
                raise ValueError(f"{role} {name} is not a column of feed {self.name}")
            if dtype and self.columns[name] != dtype:
                raise ValueError(f"{role} {name} of feed {self.name} must be a {dtype}")

    @property
    def typed_columns(self) -> dict[str, str]:
        """The non-string source columns, mapped to the types they are parsed as."""
        return {
            name: dtype for name, dtype in self.columns.items() if dtype != "string"
        }

    @property
    def value_columns(self) -> list[str]:
        """The non-key source columns."""
        return [name for name in self.columns if name not in self.key]

    @property
    def required_columns(self) -> list[str]:
        """The source columns that must be present for a row to be valid."""
        required_names = {rule.requires for rule in self.rules}
        return [name for name in self.columns if name in required_names]

    @property
    def enforced_rules(self) -> tuple[Rule, ...]:
        """All validation rules, in the order their reject reasons are reported."""
        return self.rules

    @property
    def _landed_columns(self) -> dict[str, str]:
        return dict.fromkeys([*self.columns, CORRUPT_RECORD], "string")

    @cached_property
    def source_schema(self) -> StructType:
        """The JSON read schema: every source column as a string, plus the corrupt record column."""
        return _build_schema(self._landed_columns)

    @cached_property
    def bronze_schema(self) -> StructType:
        return _build_schema(self._landed_columns | PROVENANCE_COLUMNS)

    @cached_property
    def typed_schema(self) -> StructType:
        """The schema of valid rows: source columns in their declared types, plus provenance columns."""
        return _build_schema({**self.columns} | PROVENANCE_COLUMNS)

    @cached_property
    def quarantine_schema(self) -> StructType:
        typed_columns = {
            typed_name(name): dtype for name, dtype in self.typed_columns.items()
        }
        return _build_schema(
            self._landed_columns
            | PROVENANCE_COLUMNS
            | typed_columns
            | {"reject_reason": "string"}
        )

    def with_column(self, name: str, dtype: str = "string") -> Self:
        """Return a copy with an added source column. It reads as null in partitions written without it."""
        return replace(self, columns={**self.columns, name: dtype})

    def with_rule_replaced(self, reason: str, new_rule: Rule) -> Self:
        """Return a copy in which ``new_rule`` replaces the rule with the given ``reason``."""
        if all(rule.reason != reason for rule in self.rules):
            raise ValueError(f"feed {self.name} has no rule {reason!r}")
        return replace(
            self,
            rules=tuple(
                new_rule if rule.reason == reason else rule for rule in self.rules
            ),
        )


@dataclass(frozen=True, kw_only=True)
class FactFeed(Feed):
    """A feed whose drops contain new, immutable events.

    ``event_time`` determines the event date. Each drop is deduplicated by key, keeping the earliest ``record_time``.
    """

    event_time: str
    record_time: str

    def __post_init__(self) -> None:
        super().__post_init__()
        self._expect_columns("event time", (self.event_time,), "timestamp")
        self._expect_columns("record time", (self.record_time,), "timestamp")

    @cached_property
    def silver_schema(self) -> StructType:
        return _build_schema(
            {**self.columns, "event_date": "date"} | PROVENANCE_COLUMNS
        )


@dataclass(frozen=True, kw_only=True)
class DimensionFeed(Feed):
    """A feed whose drops are extracts of an entity table, stored as a version history (SCD type 2).

    ``valid_from`` comes from the first parseable ``version_time`` column. ``tracked`` lists the
    attributes used for change detection in the condensed history, and defaults to all attributes.
    """

    version_time: tuple[str, ...]
    tracked: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        super().__post_init__()
        self._expect_columns("version time", self.version_time, "timestamp")
        if unknown := [name for name in self.tracked if name not in self.attributes]:
            raise ValueError(
                f"tracked columns {unknown} are not attributes of feed {self.name}"
            )

    @property
    def attributes(self) -> list[str]:
        """The source columns other than the key and ``version_time`` columns."""
        return [name for name in self.value_columns if name not in self.version_time]

    @property
    def enforced_rules(self) -> tuple[Rule, ...]:
        """The declared rules, followed by one that rejects rows with no valid version timestamp."""
        missing_version_time = " AND ".join(
            f"`{typed_name(name)}` IS NULL" for name in self.version_time
        )
        return (*self.rules, Rule("invalid valid_from", missing_version_time))

    @property
    def _version_columns(self) -> dict[str, str]:
        entity_columns = {
            name: self.columns[name] for name in (*self.key, *self.attributes)
        }
        return entity_columns | {"valid_from": "timestamp"}

    @cached_property
    def version_schema(self) -> StructType:
        """The schema of a version from a single drop, before ``valid_to`` is known."""
        return _build_schema(self._version_columns | PROVENANCE_COLUMNS)

    @cached_property
    def silver_schema(self) -> StructType:
        return _build_schema(
            self._version_columns
            | {"valid_to": "timestamp", "is_current": "boolean"}
            | PROVENANCE_COLUMNS
        )
