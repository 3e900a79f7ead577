"""Streaming job registry and TOML deployment config loader.

A deployment has one ``[[application]]`` table per application. Top-level settings are defaults
for all applications. A source or sink is either a folder path or a table of fields for
one of the classes in `connectors`. ``options`` are passed to the job's constructor.
"""

import tomllib
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from logtally.jobs.balance_keeper import BalanceAlerts, BalanceChangelog, BalanceKeeper
from logtally.jobs.color_counter import (
    ColorChangelog,
    ColorCounter,
    VotePublisher,
    VoteTopicCounter,
)
from logtally.jobs.output_collector import OutputCollector
from logtally.jobs.purchase_enricher import PurchaseEnricher
from logtally.jobs.rollups import BalanceByColor, HourlyTierTotals
from logtally.jobs.topic_ingest import TopicIngest
from logtally.jobs.user_table import CityCounter, UserTableKeeper
from logtally.jobs.word_counter import FrequentWords, WordChangelog, WordCounter
from logtally.sources.connectors import (
    BrokerSink,
    BrokerSource,
    FolderSink,
    FolderSource,
)
from logtally.streaming.application import Application, Settings

JOBS: dict[str, type[Application]] = {
    job_cls.job: job_cls
    for job_cls in (
        WordCounter,
        WordChangelog,
        FrequentWords,
        ColorCounter,
        ColorChangelog,
        VotePublisher,
        VoteTopicCounter,
        BalanceKeeper,
        BalanceChangelog,
        BalanceAlerts,
        UserTableKeeper,
        CityCounter,
        PurchaseEnricher,
        BalanceByColor,
        HourlyTierTotals,
        TopicIngest,
        OutputCollector,
    )
}


def create(
    spark: SparkSession, job: str, settings: Settings, **options: Any
) -> Application:
    """Create an application for the named job without starting it."""
    if job not in JOBS:
        raise ValueError(f"unknown job {job!r}; the jobs are {', '.join(JOBS)}")
    return JOBS[job](spark, settings, **options)


def read_deployment(spark: SparkSession, toml_text: str) -> list[Application]:
    """Parse a TOML deployment config and create its applications."""
    defaults = tomllib.loads(toml_text)
    app_configs = defaults.pop("application", [])
    return [_create_application(spark, defaults | config) for config in app_configs]


def _create_application(spark: SparkSession, config: dict[str, Any]) -> Application:
    job = config.pop("job")
    options = config.pop("options", {})
    config["inputs"] = {
        name: _create_connector(source_config, FolderSource, BrokerSource)
        for name, source_config in config["inputs"].items()
    }
    config["output"] = _create_connector(config["output"], FolderSink, BrokerSink)
    return create(spark, job, Settings(**config), **options)


def _create_connector(
    config: str | Mapping[str, Any], folder_cls: type, broker_cls: type
):
    if isinstance(config, str):
        return folder_cls(config)
    return (broker_cls if "servers" in config else folder_cls)(**config)
