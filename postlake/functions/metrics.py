"""Engagement, virality and trending metrics derived from a post's standard counter columns."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when


@dataclass(frozen=True)
class Thresholds:
    """Engagement rate thresholds above which a post is considered trending."""

    default: float = 0.06
    by_platform: Mapping[str, float] = field(default_factory=dict)

    def of_platform(self) -> Column:
        """Return the threshold for the row's ``platform``, falling back to the default."""
        overrides = [
            when(col("platform") == platform, threshold)
            for platform, threshold in self.by_platform.items()
        ]
        return coalesce(*overrides, lit(self.default))

    def exceeded_by(self, rate: Column) -> Column:
        """Check whether ``rate`` exceeds the platform's trending threshold. Returns null for a null rate."""
        return rate > self.of_platform()


UNIFORM_THRESHOLD = Thresholds()
NETWORK_THRESHOLDS = Thresholds(
    by_platform={"instagram": 0.06, "x": 0.01, "reddit": 0.30}
)
CANONICAL_THRESHOLD = Thresholds(default=0.05)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def engagement_rate() -> Column:
    """Compute interactions per follower, with platform-specific fallbacks.

    X often provides impressions instead of followers. Reddit provides no audience size, so the
    share of comments among likes and comments is used as a proxy.
    """
    likes, comments, saves = (
        coalesce(name, lit(0.0)) for name in ("likes", "comments", "saves")
    )
    platform = col("platform")
    return coalesce(
        safe_ratio(likes + comments + saves, col("followers")),
        when(
            platform.isin("x", "twitter"),
            safe_ratio(likes + comments + saves, col("impressions")),
        ),
        when(platform == "reddit", safe_ratio(comments, likes + comments)),
    )


def virality_score() -> Column:
    """Compute reach per impression, or comments per upvote for Reddit."""
    platform = col("platform")
    return coalesce(
        when(
            platform.isin("instagram", "x", "twitter"),
            safe_ratio(col("reach"), col("impressions")),
        ),
        when(platform == "reddit", safe_ratio(col("comments"), col("likes"))),
    )


def is_trending() -> Column:
    """Check whether a post's engagement rate exceeds the threshold shared by all platforms."""
    return UNIFORM_THRESHOLD.exceeded_by(engagement_rate())


def canonical_engagement_rate() -> Column:
    """Compute the canonical feed's engagement rate: zero without followers, else null if any counter is null."""
    interactions = col("likes").cast("double") + col("comments") + col("saves")
    return _ratio_or_zero(interactions, col("followers"))


def canonical_virality_score() -> Column:
    """Compute the canonical feed's reach per impression, or zero if there are no impressions."""
    return _ratio_or_zero(col("reach"), col("impressions"))


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return when(denominator > 0, numerator / denominator).otherwise(0.0)
