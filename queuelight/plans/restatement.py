"""Incrementally update the contact fact table as late-arriving contacts and cases change days already loaded.

A contact's repeat measures depend on all other contacts for the same customer and day, so the unit of work is
the day. Days are rebuilt from three keyed base tables: the latest record of each contact, the first case that
references it, and each case's solution. Each row carries the number of the run that last changed it. A run
rebuilds only the days affected by changed rows, and overwrites only those whose contents differ.

The fact table is committed last, together with the run number and report. If a run is killed, the next run
reuses its number and therefore also picks up any rows that the killed run had already upserted.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.numbers import zero_if_null
from queuelight.functions.times import is_in_dates
from queuelight.operators.dedup import SOURCE_ORDER, newest_first, row_hash
from queuelight.operators.differences import differences
from queuelight.operators.joins import join_null_safe
from queuelight.plans.warehouse import Warehouse
from queuelight.session import side_by_side
from queuelight.settings import DEFAULTS, Settings
from queuelight.sinks.stored import DailyTable, KeyedTable
from queuelight.sources import schemas
from queuelight.sources.changes import TrackedInput, changed_days, checksum
from queuelight.tables import contacts as contact_rules
from queuelight.tables import tickets
from queuelight.workspace import new_staging_path, scratch_scope, stage

_ROW_KEY = ("start_date", "contact_id", "skill_id", "roster_id")
_COUNT_COLUMNS = (
    "added",
    "removed",
    "changed",
    "knock_on",
    "row_count",
    "repeats",
    "recontacts",
)
_REPORT_SCHEMA = f"run_no int, restated array<struct<start_date: date, {', '.join(f'{name}: bigint' for name in _COUNT_COLUMNS)}>>"


def incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    state_dir: str | None = None,
    cuts: Sequence[date] = (date(2024, 3, 27), date(2024, 4, 9)),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Update the stored contact fact table from the exports, and report the days restated by each run.

    ``cuts`` splits the unprocessed exports into runs by file date. For each run and ``start_date``, the report
    counts the rows ``added``, ``removed`` and ``changed``. ``knock_on`` counts the changed rows whose own source
    record is the same, so the change came from other rows. The remaining columns are the day's new totals.
    """
    state_dir = state_dir or new_staging_path(spark, "state")
    table = contact_fact_table(spark, state_dir)
    warehouse = Warehouse(
        spark, data_dir, settings, shared=("tree", "skills", "comments")
    )
    with scratch_scope(spark):
        tracked_inputs = {
            source.name: TrackedInput(
                spark,
                data_dir,
                source,
                F.to_date("file_date"),
                f"{table.path}/ledgers/{source.name}",
            )
            for source in (schemas.CONTACTS, schemas.CASES)
        }
        for run_no, (start, end) in enumerate(
            pairwise([date.min, *sorted(cuts), date.max]), 1
        ):
            last_commit = table.last_note()
            processed_fingerprints, pending_days = (
                last_commit.get("exports", {name: {} for name in tracked_inputs}),
                {},
            )
            for name, tracked in tracked_inputs.items():
                pending_days[name] = [
                    day
                    for day in changed_days(
                        tracked.fingerprints, processed_fingerprints[name]
                    )
                    if start <= day < end
                ]
                processed_fingerprints[name] |= {
                    day: tracked.fingerprints[day]
                    for day in map(str, pending_days[name])
                }
            # The last run is never skipped, since comments and dimensions can change without any new export.
            if (
                any(pending_days.values())
                or run_no > last_commit.get("run_no", 0)
                or end == date.max
            ):
                batches = (
                    tracked.rows_of(pending_days[name])
                    for name, tracked in tracked_inputs.items()
                )
                update_contact_facts(
                    warehouse,
                    *batches,
                    state_dir,
                    note={"exports": processed_fingerprints},
                )
    return table.notes(_REPORT_SCHEMA).select("run_no", F.inline("restated"))


def contact_fact_table(spark: SparkSession, state_dir: str) -> DailyTable:
    """Return the stored contact fact table, which has the columns of the published table."""
    return DailyTable(spark, f"{state_dir}/fact_contacts", "start_date")


def update_contact_facts(
    warehouse: Warehouse,
    contacts: DataFrame,
    cases: DataFrame,
    state_dir: str,
    note: dict | None = None,
) -> DailyTable:
    """Upsert a batch of exported contacts and cases, and restate the affected days.

    Batches can arrive in any order and be replayed. The result matches a full refresh of all exports ingested so far,
    using the warehouse's comments and dimensions. Any change to the dimensions or settings rebuilds every day.
    """
    spark = warehouse.spark
    settings = warehouse.settings
    if settings.first_seen_contacts or settings.one_row_per_case:
        raise ValueError(
            "the stored contact table takes the newest export of a contact and the first of a case"
        )
    table = contact_fact_table(spark, state_dir)
    last_commit = table.last_note()
    run_no = last_commit.get("run_no", 0) + 1
    base_tables = _BaseTables(spark, f"{table.path}/basis", run_no)

    tasks = [
        lambda: base_tables.take_contacts(contacts),
        lambda: base_tables.take_cases(cases),
        lambda: base_tables.take_solutions(warehouse.comments),
        lambda: _dependency_fingerprints(warehouse),
    ]
    with side_by_side(spark, tasks) as futures:
        latest_contacts_df, first_cases_df, solutions_df, fingerprints = (
            future.result() for future in futures
        )

    contact_dates_df = latest_contacts_df.select("contact_id", "start_date")
    if last_commit:
        # A contact that changed date or was withdrawn also affects the day it was previously stored under.
        contact_dates_df = contact_dates_df.union(
            table.read().select(*contact_dates_df.columns)
        )
    if fingerprints == last_commit.get("rules"):
        contact_dates_df = join_null_safe(
            contact_dates_df,
            _changed_contact_ids(
                latest_contacts_df, first_cases_df, solutions_df, run_no
            ),
            ["contact_id"],
            "left_semi",
        )
    candidate_days = [
        day for (day,) in contact_dates_df.select("start_date").distinct().collect()
    ]

    queued_df = latest_contacts_df.filter(
        is_in_dates("start_date", candidate_days) & F.col("raw_queue").isNotNull()
    ).drop("run_no")
    with_case_df = contact_rules.with_first_case(
        queued_df, first_cases_df, warehouse.tree
    )
    with_solution_df = contact_rules.with_solution(with_case_df, solutions_df)
    lookups = {"skills": warehouse.skills, "staff": warehouse.staff}
    facts_df = contact_rules.contact_facts(
        with_solution_df, **lookups, settings=settings
    )
    digest = row_hash(facts_df.columns)
    rebuilt_df = stage(facts_df.withColumn("_digest", digest))

    # The row hash is persisted so the diff reads few columns. Tables created without it compute it on read.
    stored_df, has_digests = table.read(
        candidate_days, rebuilt_df.schema
    ), last_commit.get("has_digests", not last_commit)
    if not has_digests:
        stored_df = stored_df.withColumn("_digest", digest)
    daily_diffs = [
        row.asDict() for row in _diff_by_day(stored_df, rebuilt_df).collect()
    ]
    restated_days = [row["start_date"] for row in daily_diffs]
    run_metadata = {
        "run_no": run_no,
        "rules": fingerprints,
        "restated": daily_diffs,
        "has_digests": has_digests,
    }
    table.replace(restated_days, rebuilt_df, last_commit | (note or {}) | run_metadata)
    return table


class _BaseTables:
    """Keyed tables from which any day can be rebuilt. Each public method upserts into one and returns it in full."""

    def __init__(self, spark: SparkSession, path: str, run_no: int):
        self.spark = spark
        self.path = path
        self.run_no = run_no

    def take_contacts(self, raw_df: DataFrame) -> DataFrame:
        """Upsert contacts. Those without a queue are kept as tombstones, so older exports cannot restore them."""
        parsed_df = self._stamped(contact_rules.parse_contacts(raw_df))
        return self._upserted(
            self._table(
                "contacts", parsed_df, "contact_id", "start_date", newest_first()
            ),
            parsed_df,
        )

    def take_cases(self, raw_df: DataFrame) -> DataFrame:
        first_cases_df = self._stamped(
            contact_rules.first_cases(tickets.clean_service_cases(raw_df))
        )
        return self._upserted(
            self._table(
                "cases", first_cases_df, "contact_id", "file_date", SOURCE_ORDER
            ),
            first_cases_df,
        )

    def take_solutions(self, comments: DataFrame) -> DataFrame:
        """Upsert changed solutions. Comments have no lineage columns, so they are diffed against the stored table."""
        incoming_df = self._stamped(comments.select("case_id", "solution"))
        table = self._table("solutions", incoming_df, "case_id", "run_no")
        before_df, after_df = (
            df.drop("run_no").filter(F.col("solution").isNotNull())
            for df in (table.read(), incoming_df)
        )
        case_id = F.coalesce("after.case_id", "before.case_id").alias("case_id")
        changed_df = differences(before_df, after_df, table.key).select(
            case_id, "after.solution"
        )
        return self._upserted(table, self._stamped(changed_df))

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("run_no", F.lit(self.run_no))

    def _table(
        self,
        name: str,
        rows: DataFrame,
        key: str,
        sorted_by: str,
        order: Sequence[Column | str] = (),
    ) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.path}/{name}", rows.schema, [key], sorted_by, order
        )

    @staticmethod
    def _upserted(table: KeyedTable, rows: DataFrame) -> DataFrame:
        table.upsert(rows)
        return table.read()


def _changed_contact_ids(
    latest_contacts_df: DataFrame,
    first_cases_df: DataFrame,
    solutions_df: DataFrame,
    run_no: int,
) -> DataFrame:
    """Return the IDs of contacts whose record, first case or solution changed since the last commit."""
    is_current_run = F.col("run_no") == run_no
    solution_changed_df = first_cases_df.join(
        solutions_df.filter(is_current_run).select("case_id"), "case_id", "left_semi"
    )
    changed_dfs = (
        latest_contacts_df.filter(is_current_run),
        first_cases_df.filter(is_current_run),
        solution_changed_df,
    )
    return reduce(DataFrame.union, (df.select("contact_id") for df in changed_dfs))


def _dependency_fingerprints(warehouse: Warehouse) -> list[str]:
    """Return fingerprints of the dimensions and settings that the contact fact table depends on."""
    settings = warehouse.settings
    dimensions = (
        warehouse.tree,
        warehouse.skills,
        warehouse.staff.select("login", "roster_id"),
    )
    setting_values = (
        settings.tidy_keys,
        settings.pool_unidentified,
        settings.test_reasons,
        settings.test_customers,
    )
    return [
        *(str(df.agg(checksum(df)).first()[0]) for df in dimensions),
        repr(setting_values),
    ]


def _diff_by_day(stored_df: DataFrame, rebuilt_df: DataFrame) -> DataFrame:
    """Return one summary row for each day on which the two tables differ, comparing rows by ``_digest``."""

    def select_diff_columns(df: DataFrame) -> DataFrame:
        lineage = F.struct("source_file", "row_no").alias("origin")
        return df.select(*_ROW_KEY, lineage, "_digest")

    before, after = F.col("before"), F.col("after")
    by_day = differences(
        select_diff_columns(stored_df), select_diff_columns(rebuilt_df), _ROW_KEY
    ).groupBy(F.coalesce("after.start_date", "before.start_date").alias("start_date"))
    change_counts_df = by_day.agg(
        F.count_if(before.isNull()).alias("added"),
        F.count_if(after.isNull()).alias("removed"),
        F.count_if(before.isNotNull() & after.isNotNull()).alias("changed"),
        F.count_if(before["origin"] == after["origin"]).alias("knock_on"),
    )
    totals_df = rebuilt_df.groupBy("start_date").agg(
        F.count("*").alias("row_count"),
        F.sum("is_repeat").alias("repeats"),
        F.sum("is_recontact").alias("recontacts"),
    )
    report_df = join_null_safe(change_counts_df, totals_df, ["start_date"])
    return report_df.select(
        "start_date", *(zero_if_null(name).alias(name) for name in _COUNT_COLUMNS)
    )
