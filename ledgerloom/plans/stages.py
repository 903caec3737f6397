"""Run an hourly pipeline's stages in dependency order and record which have finished."""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession

from ledgerloom.functions.times import parse_hour
from ledgerloom.session import run_concurrently
from ledgerloom.storage.files import Journal

log = logging.getLogger(__name__)


class StageError(RuntimeError):
    """Raised when stages fail or are blocked by unfinished upstream stages."""


@dataclass(frozen=True)
class Stage:
    """A job called with ``(spark, data_dir, out_dir, hour)``, and its upstream dependencies."""

    name: str
    job: Callable[[SparkSession, str, str, str], object]
    after: Sequence[str] = ()


class HourlyRun:
    """A pipeline run for a single hour. ``stages`` must be listed in topological order."""

    def __init__(
        self,
        name: str,
        stages: Sequence[Stage],
        spark: SparkSession,
        data_dir: str,
        out_dir: str,
        hour: str,
    ):
        parse_hour(hour)
        self._stages = {stage.name: stage for stage in stages}
        self._spark = spark
        self._arguments = (spark, data_dir, out_dir, hour)
        self._journal = Journal(spark, f"{out_dir}/runs/{name}/{hour}")
        self._lock = threading.Lock()

    def finished(self) -> set[str]:
        """Return the names of stages whose output is complete and no older than upstream output."""
        return set(self._journal.latest()[1].get("finished", ()))

    def run(self, only: str | None = None, rerun: bool = False) -> None:
        """Run the unfinished stages, all stages if ``rerun``, or just the stage named by ``only``.

        Independent stages run concurrently. A failed stage blocks its downstream stages; the
        others still run, and a ``StageError`` is raised at the end.
        """
        if only is not None and only not in self._stages:
            raise ValueError(
                f"unknown stage {only!r}; choose from {list(self._stages)}"
            )
        selected = {only} if only else set(self._stages)
        if only or rerun:
            self._record(self.finished() - self._with_dependents(selected))

        failures: dict[str, Exception] = {}
        while ready := self._ready(selected - set(failures)):
            run_concurrently(
                self._spark,
                *[partial(self._attempt, stage, failures) for stage in ready],
            )

        blocked = sorted(selected - self.finished() - set(failures))
        if failures or blocked:
            cause = next(iter(failures.values()), None)
            raise StageError(
                f"failed: {sorted(failures)}; not started: {blocked}"
            ) from cause

    def _ready(self, names: set[str]) -> list[Stage]:
        finished = self.finished()
        pending = [self._stages[name] for name in sorted(names - finished)]
        return [stage for stage in pending if finished.issuperset(stage.after)]

    def _attempt(self, stage: Stage, failures: dict[str, Exception]) -> None:
        try:
            stage.job(*self._arguments)
        except Exception as error:
            log.exception("stage %s failed", stage.name)
            failures[stage.name] = error
        else:
            with self._lock:
                self._record(self.finished() | {stage.name})

    def _with_dependents(self, names: set[str]) -> set[str]:
        affected = set(names)
        for stage in self._stages.values():
            if affected.intersection(stage.after):
                affected.add(stage.name)
        return affected

    def _record(self, finished: set[str]) -> None:
        self._journal.add(self._journal.latest()[0] + 1, {"finished": sorted(finished)})
