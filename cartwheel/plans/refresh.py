"""Full refresh pipeline: load two CSV inputs and publish the tables, mart and reports.

Only the final step is visible to readers, and it swaps all outputs atomically. A blocked or crashed
run therefore leaves published data unchanged, and the next run resumes from the last checkpoint.

Each file is read once. Its records are parsed twice, for validation and for type casting. Violation
counts for all rules except the audit rules are collected during the writes of those two passes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from cartwheel.plans import loading, publishing, staging
from cartwheel.plans.offending_ids import (
    Listing,
    write_duplicate_ids,
    write_unmatched_ids,
)
from cartwheel.plans.steps import Step, get_completed_steps, run_step
from cartwheel.quality import gate, rules
from cartwheel.quality.business import DEFAULT_EXPECTATIONS, Expectations
from cartwheel.quality.order_ids import has_counterpart, sold_order_ids
from cartwheel.quality.rules import (
    ROW_COUNT_KEY,
    RuleFailure,
    QualityError,
    Rule,
    RuleObservation,
    ValidationResult,
)
from cartwheel.reports.labels import Labels
from cartwheel.schema import DATASETS, EVENTS, ORDERS, Dataset
from cartwheel.session import run_concurrently, small_tasks
from cartwheel.sources.deliveries import list_input_files
from cartwheel.sources.scratch import scratch_scope
from cartwheel.sources.store import Draft, Snapshot, Store
from cartwheel.sources.tables import small_table

STAGES = ("raw_values", "staging", "load", "audit", "publish")
BUSINESS_RULES = "business_rules"

_SOLD_ID_TABLES = {EVENTS: "purchased_ids", ORDERS: "ordered_ids"}

# Workspace metadata keys used to pass state to downstream steps.
_RAW_COUNTS = "raw_counts"
_STAGED_COUNTS = "staged_counts"
_WARNINGS = "warnings"
_AUDIT_FAILURES = "audit_failures"
_LISTINGS = "listings"


class RefreshBlocked(QualityError):
    """Raised when a blocking check stops the refresh in `stage`.

    `failures` holds the failed rules, and `listings` the offending order ids found so far.
    """

    def __init__(
        self,
        stage: str,
        failures: Sequence[RuleFailure],
        listings: Sequence[Listing] = (),
    ):
        reason = f"Refresh blocked in {stage}: {', '.join(map(str, failures))}"
        super().__init__(failures, "\n".join([reason, *map(str, listings)]))
        self.stage, self.listings = stage, tuple(listings)

    @property
    def faults(self) -> int:
        """The number of invalid rows or keys, as the sum of each dataset's highest violation count."""
        sorted_failures = sorted(self.failures, key=lambda failure: failure.violations)
        return sum(
            {
                failure.dataset: failure.violations for failure in sorted_failures
            }.values()
        )


@dataclass(frozen=True)
class RefreshOutcome:
    """Result of a refresh: the published snapshot, warnings, offending order ids and skipped steps."""

    published: Snapshot
    business_rules: ValidationResult
    listings: tuple[Listing, ...]
    skipped_steps: tuple[str, ...]


def full_refresh(
    spark: SparkSession,
    events_path: str,
    orders_path: str,
    root: str,
    *,
    expected: Expectations = DEFAULT_EXPECTATIONS,
    labels: Labels | None = None,
    names: Labels | None = None,
    retries: int = 1,
    after_step: Callable[[str], None] | None = None,
) -> RefreshOutcome:
    """Validate, stage, load and audit both CSV inputs, then replace everything published in `root`.

    The mart and the reports are published to `<root>/<name>`; `names` renames those directories,
    and `labels` renames their columns.

    An incomplete run with the same files and settings is resumed. A step that fails with anything
    other than a data quality error is retried up to `retries` times. `after_step` is called with
    each step's name after it runs but before it is committed, and can fail the step by raising.

    Raises `FileNotFoundError` for a missing input, `QualityError` for missing columns or malformed
    quoting, and `RefreshBlocked` if the rows fail a blocking check.
    """
    store = Store(spark, root)
    fingerprint = repr(
        (_fingerprint_inputs(spark, events_path, orders_path), expected, labels, names)
    )
    checkpointed_steps = get_completed_steps(store, fingerprint)
    skipped_steps = () if "release" in checkpointed_steps else tuple(checkpointed_steps)

    completed_steps = list(skipped_steps)
    with scratch_scope():
        raw_dfs = (
            ()
            if "stage" in skipped_steps
            else gate.open_delivery(spark, events_path, orders_path)
        )
        steps = _RefreshJob(
            store, dict(zip(DATASETS, raw_dfs)), expected, labels, names
        ).steps()
        for step in steps[len(skipped_steps) :]:
            try:
                run_step(store, step, fingerprint, completed_steps, retries, after_step)
            except QualityError as error:
                listings = (
                    _get_listings(store.workspace().current())
                    if completed_steps
                    else ()
                )
                raise RefreshBlocked(step.stage, error.failures, listings) from None
            completed_steps.append(step.name)

    workspace = store.workspace().current()
    return RefreshOutcome(
        store.current(),
        _get_validation_result(workspace, _WARNINGS),
        _get_listings(workspace),
        skipped_steps,
    )


def stage_report(store: Store, blocked: RefreshBlocked | None = None) -> DataFrame:
    """Return the status of each stage of a run, with the stored row counts after the run."""
    num_passed = STAGES.index(blocked.stage) if blocked else len(STAGES)
    results = [("passed", 0)] * num_passed
    if blocked:
        results += [("failed", blocked.faults)] + [("skipped", None)] * (
            len(STAGES) - num_passed - 1
        )
    snapshot = store.current()
    row_counts = [
        snapshot.read(d.name).count() if d.name in snapshot else 0 for d in DATASETS
    ]
    return small_table(
        store.spark,
        [
            (index + 1, STAGES[index], *result, *row_counts)
            for index, result in enumerate(results)
        ],
        "stage_no int, stage string, status string, faults bigint, "
        "stored_events bigint, stored_orders bigint",
    )


@dataclass(frozen=True)
class _RefreshJob:
    """The steps of a single refresh. Each step reads upstream outputs from the workspace."""

    store: Store
    delivery: dict[Dataset, DataFrame]
    expected: Expectations
    labels: Labels | None
    names: Labels | None

    def steps(self) -> list[Step]:
        return [
            Step("inspect", "raw_values", self.inspect_both),
            Step("report_business_rules", "raw_values", self.report_business_rules),
            Step("stage", "staging", self.stage_both),
            Step(
                "require_values",
                "load",
                partial(_run_for_both_datasets, self.require_values),
            ),
            Step("load_events", "load", partial(self.load, EVENTS)),
            Step("load_orders", "load", partial(self.load, ORDERS)),
            Step("audit", "audit", self.audit),
            Step(
                "accept",
                "audit",
                lambda draft: _get_validation_result(draft, _AUDIT_FAILURES).enforce(),
            ),
            Step("export", "publish", self.export),
            Step("release", "publish", self.release),
        ]

    def inspect_both(self, draft: Draft) -> None:
        draft.notes.update({_RAW_COUNTS: {}, _STAGED_COUNTS: {}, _LISTINGS: []})
        _run_for_both_datasets(self.inspect, draft)

    def inspect(self, dataset: Dataset, draft: Draft) -> None:
        """Count raw-data rule violations while writing the order ids, then enforce the quality gate."""
        checks = gate.raw_value_rules(dataset)
        checks.append(rules.all_of("acceptable_row", checks))
        observed_rules = [
            *checks,
            *self.expected.row_rules(dataset),
            *staging.staging_rules(),
        ]
        observation = RuleObservation(self.delivery[dataset], observed_rules)
        draft.replace(
            _SOLD_ID_TABLES[dataset], sold_order_ids(observation.rows, dataset)
        )
        draft.notes[_RAW_COUNTS][dataset.name] = observation.counts
        _enforce_checks(draft, _RAW_COUNTS, dataset, checks)

    def report_business_rules(self, draft: Draft) -> None:
        # Order ids are nearly unique, so a task's aggregation state is as large as its input.
        with small_tasks(draft.spark, shuffled_rows=sum(_get_input_row_counts(draft))):
            listings = write_unmatched_ids(
                draft, *map(draft.read, _SOLD_ID_TABLES.values())
            )
        unmatched_counts, report_rows = {
            listing.problem: listing.ids for listing in listings
        }, []
        for dataset in DATASETS:
            counts = draft.notes[_RAW_COUNTS][dataset.name] | unmatched_counts
            checks = [*self.expected.row_rules(dataset), has_counterpart(dataset)]
            report_rows += [
                (dataset.name, r.name, r.severity, counts.get(r.name, 0))
                for r in checks
            ]
        report_schema = (
            "dataset string, rule string, severity string, violations bigint"
        )
        report_df = small_table(draft.spark, report_rows, report_schema).coalesce(1)
        draft.replace(
            BUSINESS_RULES, report_df.withColumn("passed", col("violations") == 0)
        )
        draft.notes.update(
            {
                _WARNINGS: sorted(row for row in report_rows if row[-1]),
                _LISTINGS: listings,
            }
        )

    def stage_both(self, draft: Draft) -> None:
        def stage_dataset(dataset: Dataset, staging_draft: Draft) -> None:
            _enforce_checks(draft, _RAW_COUNTS, dataset, staging.staging_rules())
            counts = staging.stage_table(staging_draft, dataset, self.delivery[dataset])
            draft.notes[_STAGED_COUNTS][dataset.name] = counts

        with self.store.staging().change() as staging_draft:
            _run_for_both_datasets(stage_dataset, staging_draft)

    def require_values(self, dataset: Dataset, draft: Draft) -> None:
        _enforce_checks(draft, _STAGED_COUNTS, dataset, loading.value_rules(dataset))

    def load(self, dataset: Dataset, draft: Draft) -> None:
        draft.adopt(self.store.staging().current(), [dataset.name])

    def audit(self, draft: Draft) -> None:
        """Audit the tables against the record counts of the CSV inputs.

        The result is enforced in the next step, so that the duplicate id listing is committed even
        if the audit fails.
        """
        event_count, order_count = _get_input_row_counts(draft)
        with small_tasks(draft.spark, shuffled_rows=order_count):
            result = ValidationResult.of(
                loading.audit_tables(draft, event_count, order_count)
            )
            draft.notes[_AUDIT_FAILURES] = list(map(astuple, result.failures))
            if not result.passed:
                draft.notes[_LISTINGS] += write_duplicate_ids(
                    draft, draft.read(ORDERS.name)
                )

    def export(self, draft: Draft) -> None:
        draft.drop(*publishing.EXPORTS)
        publishing.publish_outputs(draft, self.labels, self.names)

    def release(self, draft: Draft) -> None:
        with self.store.change() as publish_draft:
            publish_draft.adopt(draft, [*publishing.OUTPUTS, BUSINESS_RULES])


def _run_for_both_datasets(
    work: Callable[[Dataset, Draft], None], draft: Draft
) -> None:
    """Run `work` on both datasets concurrently, and raise any rule failures as a single error."""

    def collect_failures(dataset: Dataset) -> tuple[RuleFailure, ...]:
        try:
            work(dataset, draft)
        except QualityError as error:
            return error.failures
        return ()

    event_failures, order_failures = run_concurrently(
        draft.spark, *[partial(collect_failures, d) for d in DATASETS]
    )
    ValidationResult(event_failures + order_failures).enforce()


def _enforce_checks(
    work: Snapshot, metadata_key: str, dataset: Dataset, checks: Sequence[Rule]
) -> None:
    ValidationResult.of_counts(
        dataset.name, checks, work.notes[metadata_key][dataset.name]
    ).enforce()


def _get_input_row_counts(work: Snapshot) -> list[int]:
    return [
        work.notes[_RAW_COUNTS][dataset.name][ROW_COUNT_KEY] for dataset in DATASETS
    ]


def _get_validation_result(work: Snapshot, metadata_key: str) -> ValidationResult:
    return ValidationResult(
        tuple(RuleFailure(*failure) for failure in work.notes[metadata_key])
    )


def _get_listings(work: Snapshot) -> tuple[Listing, ...]:
    return tuple(Listing(*listing) for listing in work.notes[_LISTINGS])


def _fingerprint_inputs(spark: SparkSession, *paths: str) -> tuple:
    """Return the paths and a hash of their files' names, sizes and modification times."""
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return (*paths, *list_input_files(spark, *paths).agg(digest).first())
