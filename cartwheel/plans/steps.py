"""Checkpointed step execution, so that an interrupted job can resume.

A step writes to the store's workspace, and is marked complete in the same commit as its tables.
Partial output is therefore never treated as complete.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from cartwheel.quality.rules import QualityError
from cartwheel.sources.store import Draft, Store

log = logging.getLogger(__name__)

_PROGRESS_KEY = "progress"


@dataclass(frozen=True)
class Step:
    """A checkpointed unit of work, and the pipeline stage it belongs to."""

    name: str
    stage: str
    work: Callable[[Draft], None]


def get_completed_steps(store: Store, fingerprint: str | None = None) -> list[str]:
    """Return the names of the steps completed by the latest run.

    The list is empty if that run had a different input `fingerprint`, or if another job has used
    the workspace since.
    """
    workspace = store.workspace().current()
    progress = workspace.notes.get(_PROGRESS_KEY, {})
    is_current = progress.get("as_of") == workspace.number and fingerprint in (
        None,
        progress["inputs"],
    )
    return progress["finished"] if is_current else []


def run_step(
    store: Store,
    step: Step,
    fingerprint: str,
    completed_steps: Sequence[str],
    retries: int,
    after_step: Callable[[str], None] | None = None,
) -> None:
    """Run a step, and checkpoint it as complete after `completed_steps`.

    Failures other than data quality errors are retried up to `retries` times.
    """
    for retries_left in range(retries, -1, -1):
        try:
            with store.workspace().change() as draft:
                step.work(draft)
                if after_step:
                    after_step(step.name)
                draft.notes[_PROGRESS_KEY] = {
                    "inputs": fingerprint,
                    "finished": [*completed_steps, step.name],
                    "as_of": draft.number,
                }
        except Exception as error:
            if isinstance(error, QualityError) or not retries_left:
                raise
            log.warning("Step %s failed and is tried again: %s", step.name, error)
        else:
            log.info("Finished step %s", step.name)
            return
