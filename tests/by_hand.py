"""Naive Python reference implementations for results that cannot be expressed in SQL."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise

HALF_HOUR = timedelta(minutes=30)


def find_connected_components(sets):
    """Merge sets that overlap directly or transitively."""
    component_by_member = {}
    for members in sets:
        merged = frozenset(members).union(
            *{component_by_member.get(member, frozenset()) for member in members}
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return set(component_by_member.values())


def account_groups(user_devices, user_emails):
    """Return each user with their group's minimum ID and size, from ``(user, device)`` and ``(user, email)`` pairs."""
    users_by_identifier = defaultdict(set)
    for user, device in user_devices:
        users_by_identifier[("device", device) if device else user].add(user)
    for user, email in user_emails:
        normalized_email = email.strip(" ").encode().lower()
        users_by_identifier[
            ("email", normalized_email) if normalized_email else user
        ].add(user)
    return sorted(
        (user, min(group), len(group))
        for group in find_connected_components(users_by_identifier.values())
        for user in group
    )


def title_ranks(plays):
    """Compute each title's PageRank from ``(user, played_at, play_id, drop, title)`` rows."""
    plays = sorted(row for row in plays if row[-1] is not None)
    edges = defaultdict(Counter)
    for (user, time, *_, title), (next_user, next_time, *_, next_title) in pairwise(
        plays
    ):
        if user == next_user and title != next_title and next_time - time <= HALF_HOUR:
            edges[title][next_title] += 1
    titles = {row[-1] for row in plays}
    scores = dict.fromkeys(titles, 1 / len(titles))
    for _ in range(20):
        contributions = dict.fromkeys(
            titles, sum(scores[title] for title in titles - edges.keys()) / len(titles)
        )
        for title, targets in edges.items():
            for target, weight in targets.items():
                contributions[target] += scores[title] * weight / targets.total()
        scores = {
            title: 0.15 / len(titles) + 0.85 * contributions[title] for title in titles
        }
    return scores


def sessionize(plays):
    """Group ``(user, timestamp, ...)`` rows into one list per session."""
    sessions = []
    for row in sorted(plays, key=lambda row: row[:2]):
        if (
            not sessions
            or sessions[-1][-1][0] != row[0]
            or row[1] - sessions[-1][-1][1] > HALF_HOUR
        ):
            sessions.append([])
        sessions[-1].append(row)
    return sessions


def compute_roc_auc(labels, scores):
    """Return the probability that a positive example scores higher than a negative one, counting ties as half."""
    positives = Counter(score for label, score in zip(labels, scores) if label)
    negatives = Counter(score for label, score in zip(labels, scores) if not label)
    u_statistic = sum(
        positives[pos] * negatives[neg] * ((pos > neg) + (pos == neg) / 2)
        for pos in positives
        for neg in negatives
    )
    return u_statistic / (positives.total() * negatives.total())
