"""Reporting of job metrics, such as row counts."""

from __future__ import annotations

import logging

MetricValue = int | float | list[str] | None
Report = dict[str, MetricValue]

log = logging.getLogger("postlake")


def report(job: str, **metrics: MetricValue) -> Report:
    """Log a job's metrics and return them."""
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    return metrics
