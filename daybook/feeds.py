"""The music service's two built-in feeds, and a parser for additional feeds defined in TOML."""

from __future__ import annotations

import tomllib

from daybook.spec import (
    DimensionFeed,
    FactFeed,
    Feed,
    Rule,
    not_negative,
    positive,
    readable,
    required,
)

PLAYS = FactFeed(
    name="plays",
    columns={
        "play_id": "string",
        "user_id": "string",
        "content_id": "string",
        "device_id": "string",
        "played_at": "timestamp",
        "created_at": "timestamp",
        "updated_at": "timestamp",
        "ms_played": "bigint",
    },
    key=("play_id",),
    rules=(
        required("play_id"),
        required("user_id"),
        readable("played_at"),
        readable("ms_played"),
        positive("ms_played"),
    ),
    event_time="played_at",
    record_time="created_at",
)

USERS = DimensionFeed(
    name="users",
    columns={
        "user_id": "string",
        "email": "string",
        "country": "string",
        "plan_tier": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    key=("user_id",),
    rules=(required("user_id"), required("email")),
    version_time=("updated_at", "created_at"),
    tracked=("country", "plan_tier"),
)

FEEDS = (PLAYS, USERS)

_FEED_TYPES = {"facts": FactFeed, "dimension": DimensionFeed}
_RULE_FACTORIES = {
    "required": required,
    "readable": readable,
    "positive": positive,
    "not_negative": not_negative,
}


def feed_from_toml(text: str) -> Feed:
    """Build a feed from a TOML definition.

    ``kind`` is ``facts`` or ``dimension``; the other entries are the fields of that class. A rule is
    a shorthand such as ``{required = "id"}``, or ``{reason = "...", fails_when = "<Spark SQL>"}``.
    """
    fields = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in tomllib.loads(text).items()
    }
    feed_type = fields.pop("kind", None)
    if feed_type not in _FEED_TYPES:
        raise ValueError(
            f"kind must be one of {sorted(_FEED_TYPES)}, not {feed_type!r}"
        )
    rules = tuple(_parse_rule(rule_config) for rule_config in fields.pop("rules", ()))
    return _FEED_TYPES[feed_type](**fields, rules=rules)


def _parse_rule(rule_config: dict[str, str]) -> Rule:
    if len(rule_config) != 1:
        return Rule(**rule_config)
    [(rule_type, column)] = rule_config.items()
    if rule_type not in _RULE_FACTORIES:
        raise ValueError(
            f"a rule must be one of {sorted(_RULE_FACTORIES)}, not {rule_type!r}"
        )
    return _RULE_FACTORIES[rule_type](column)
