"""The daily close job: ingest, rebuild and publish the payouts, then run data quality checks."""

import logging
import time
from dataclasses import dataclass, field

from pyspark.sql import Row

from tippool.operators.pay.models import Models
from tippool.operators.quality.checks import run_checks
from tippool.plans.build import build_warehouse
from tippool.plans.extraction import BadRecords
from tippool.plans.ingest import Ingest, Step
from tippool.settings import GRATUITY_RATE, TOLERANCE_CENTS

log = logging.getLogger(__name__)

RETRY_AFTER_SECONDS = 300.0


@dataclass(frozen=True)
class CheckReport:
    """The results of all data quality checks."""

    outcomes: list[Row]

    @property
    def failed(self) -> list[Row]:
        return [outcome for outcome in self.outcomes if not outcome.passed]

    @property
    def passed(self) -> bool:
        return not self.failed


def check_models(models: Models, tolerance_cents: int = TOLERANCE_CENTS) -> CheckReport:
    """Run all data quality checks. Failures are logged but don't modify data or fail the job."""
    report = CheckReport(run_checks(models, tolerance_cents).collect())
    for model, rule, columns, failures, _ in report.failed:
        log.warning("Check %s.%s.%s has %d failures", model, rule, columns, failures)
    log.info("%d of %d checks failed", len(report.failed), len(report.outcomes))
    return report


@dataclass
class DailyClose:
    """The end-to-end daily job: ingest, build and data quality checks."""

    ingest: Ingest
    rate: float = GRATUITY_RATE
    tolerance_cents: int = TOLERANCE_CENTS
    retry_after_seconds: float = RETRY_AFTER_SECONDS
    models: Models | None = field(default=None, init=False)
    report: CheckReport | None = field(default=None, init=False)

    def steps(self) -> list[Step]:
        return [*self.ingest.steps(), self.build, self.check]

    def run(self) -> CheckReport:
        """Run the steps in order, retrying a failed step once except on ``BadRecords``."""
        for step in self.steps():
            try:
                step()
            except BadRecords:
                raise
            except Exception:
                log.exception("Step %s failed and will be tried again", step.__name__)
                time.sleep(self.retry_after_seconds)
                step()
        return self.report

    def build(self) -> None:
        self.models = build_warehouse(self.ingest.warehouse, self.rate)

    def check(self) -> None:
        self.report = check_models(self.models, self.tolerance_cents)
