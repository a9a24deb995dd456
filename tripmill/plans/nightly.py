"""Scheduler-agnostic nightly pipeline: landing files to bronze, silver and gold, then validation.

Stages share data only through stored tables, and every step is idempotent. Completed steps write a
marker file under the run id, so that a retry skips them, even from a new process.
"""

import logging
import threading
import time
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.concurrency import run_concurrently
from tripmill.operators.silver import valid_trips
from tripmill.plans.bronze import load_bronze
from tripmill.plans.gold import build_gold, renew_dates, renew_surge
from tripmill.plans.guards import DataQualityError, validate_layers
from tripmill.plans.refresh import append_new_rows, changed_dates, read_new_bronze_rows
from tripmill.plans.silver import build_silver
from tripmill.schema import TIMESTAMP, build_schema
from tripmill.sources import files
from tripmill.sources.layers import GOLD_TABLES, LakePaths, bronze_table
from tripmill.sources.tables import Table

log = logging.getLogger(__name__)

Steps = dict[str, Callable[[], object]]

# Per-stage SLAs, and the retry policy for a failed run.
DEADLINES = {
    "bronze": timedelta(minutes=30),
    "silver": timedelta(minutes=45),
    "gold": timedelta(minutes=60),
}
RETRIES = 2
RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class Alert:
    """News for the people on call: a stage failed, overran, skipped files or refused a load."""

    run_id: str
    stage: str
    problem: str
    detail: str


def log_alert(alert: Alert) -> None:
    """Log the alert as an error. This is the default alert handler."""
    log.error(
        "Run %s: stage %s %s: %s",
        alert.run_id,
        alert.stage,
        alert.problem,
        alert.detail,
    )


def _log_step(step: str) -> None:
    log.info("Finished %s", step)


@dataclass(frozen=True)
class NightlyRun:
    """A single run of the nightly pipeline.

    Attributes:
        run_id: A scheduler should pass its own run id, so that its retries resume the run.
        incremental: Append only the loads since the last successful run, and rewrite only their
            gold dates. A load that fails the rejection rate check is reported and skipped. Falls
            back to a full rebuild if there is no previous run.
        file_format: The format of the landing files, csv or json.
        concurrent: Run the steps of a stage concurrently.
        notify: Callback for every alert; use it to send emails or pages.
        on_step: Callback that receives the name of each completed step.
    """

    spark: SparkSession
    landing_folder: str
    lake: LakePaths
    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    incremental: bool = False
    file_format: str = "csv"
    concurrent: bool = True
    notify: Callable[[Alert], None] = log_alert
    on_step: Callable[[str], None] = _log_step
    deadlines: Mapping[str, timedelta] = field(default_factory=DEADLINES.copy)

    def run(self, retries: int = RETRIES, retry_delay: timedelta = RETRY_DELAY) -> None:
        """Run the pipeline, retrying on any failure except a ``DataQualityError``."""
        for _ in range(retries):
            try:
                return self.attempt()
            except DataQualityError:
                raise
            except Exception:
                log.warning("Retrying run %s in %s", self.run_id, retry_delay)
                time.sleep(retry_delay.total_seconds())
        return self.attempt()

    def attempt(self) -> None:
        """Run the pending steps in order. A failure sends an alert and stops all later stages."""
        stages = {
            "bronze": self._bronze_steps,
            "silver": self._silver_steps,
            "gold": self._gold_steps,
            "validation": self._validation_steps,
        }
        for stage, get_steps in stages.items():
            with self._watching(stage):
                jobs = [
                    partial(self._once, step, step_fn)
                    for step, step_fn in get_steps().items()
                ]
                if self.concurrent:
                    run_concurrently(self.spark, jobs)
                else:
                    for job in jobs:
                        job()

    def _bronze_steps(self) -> Steps:
        def ingest() -> None:
            options = {
                "file_format": self.file_format,
                "checkpoint": f"{self.lake.state}/bronze",
            }
            if skipped := load_bronze(
                self.spark, self.landing_folder, self.lake.bronze, **options
            ):
                self.notify(
                    Alert(self.run_id, "bronze", "skipped files", ", ".join(skipped))
                )

        return {"bronze": ingest}

    def _silver_steps(self) -> Steps:
        job_args = self.spark, self.lake.bronze, self.lake.silver, self.lake.quarantine

        def append(since: datetime) -> None:
            for load in append_new_rows(*job_args, since).toLocalIterator():
                detail = (
                    f"{load.rejected_records} of the {load.total_records} rows loaded at "
                    f"{load.ingested_at.astimezone(UTC)} are invalid"
                )
                self.notify(Alert(self.run_id, "silver", "refused a load", detail))

        since = self._refresh_since()
        return {
            "silver": (
                partial(append, since) if since else partial(build_silver, *job_args)
            )
        }

    def _gold_steps(self) -> Steps:
        job_args = self.spark, self.lake.silver, self.lake.gold
        if since := self._refresh_since():
            dates = changed_dates(
                valid_trips(self._new_rows()), self.lake.silver, since
            )
            return {
                "gold_dates": partial(renew_dates, *job_args, dates),
                "surge_analysis": partial(renew_surge, *job_args, dates),
            }
        return {name: partial(build_gold, *job_args, [name]) for name in GOLD_TABLES}

    def _validation_steps(self) -> Steps:
        def validate_and_save_watermark() -> None:
            validate_layers(self.spark, self.lake.bronze, self.lake.silver)
            watermark = self._new_rows().agg(F.max("ingested_at").alias("last_load"))
            self._published().write(watermark, "append")

        return {"validation": validate_and_save_watermark}

    def _new_rows(self) -> DataFrame:
        """Return the bronze rows that this run has to process."""
        if since := self._refresh_since():
            return read_new_bronze_rows(self.spark, self.lake.bronze, since)
        return bronze_table(self.spark, self.lake.bronze).read()

    def _published(self) -> Table:
        """Return the watermark table: the latest load published to gold by each successful run."""
        return Table(
            self.spark,
            f"{self.lake.state}/published",
            build_schema(last_load=TIMESTAMP),
        )

    def _refresh_since(self) -> datetime | None:
        """Return the earliest ingestion time that counts as new, or None for a full rebuild."""
        if not self.incremental:
            return None
        [micros] = (
            self._published()
            .read_or_empty()
            .agg(F.max(F.unix_micros("last_load")))
            .first()
        )
        if micros is None:
            return None
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros + 1)

    def _once(self, step: str, step_fn: Callable[[], object]) -> None:
        marker_path = f"{self.lake.state}/runs/{quote(self.run_id, safe='')}/{step}"
        if not files.exists(self.spark, marker_path):
            step_fn()
            files.touch(self.spark, marker_path)
            self.on_step(step)

    @contextmanager
    def _watching(self, stage: str) -> Iterator[None]:
        """Send an alert if the stage fails, and as soon as it misses its deadline."""
        timer = None
        if stage in self.deadlines:
            deadline = self.deadlines[stage]
            deadline_alert = Alert(
                self.run_id, stage, "overran", f"still running after {deadline}"
            )
            timer = threading.Timer(
                deadline.total_seconds(), self.notify, [deadline_alert]
            )
            timer.start()
        try:
            yield
        except Exception as error:
            self.notify(Alert(self.run_id, stage, "failed", str(error)))
            raise
        finally:
            if timer:
                timer.cancel()
                timer.join()
