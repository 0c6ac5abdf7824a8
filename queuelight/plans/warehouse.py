"""How the reporting tables derive from the inputs and from one another."""

from collections.abc import Callable, Collection, Mapping
from contextlib import suppress
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelight.functions.workdays import WorkCalendar
from queuelight.operators.dedup import deduplicate_by_digest, deduplicate_wide
from queuelight.operators.joins import Bucketed
from queuelight.session import limit_codegen_method_size
from queuelight.settings import DEFAULTS, Settings
from queuelight.sources import schemas
from queuelight.sources.inputs import MissingColumnsError, read_input
from queuelight.tables import (
    attribution,
    catalogues,
    intervals,
    roster,
    surveys,
    taxonomy,
    tickets,
)
from queuelight.tables import cases as case_rules
from queuelight.tables import contacts as contact_rules
from queuelight.tables import sales as sale_rules
from queuelight.workspace import checkpoint, stage, stage_bucketed

# Shared tables that several others join by the key they were deduplicated on.
_BUCKET_KEYS = {"contacts": "contact_id", "comments": "case_id"}


def _table(build: Callable) -> property:
    """Declare a table that is planned on first use, by one thread, and staged if the warehouse shares it."""
    name = build.__name__

    @wraps(build)
    def get(warehouse: "Warehouse"):
        with warehouse._locks.setdefault(name, Lock()):
            if name not in warehouse._built:
                rows = build(warehouse)
                if name in warehouse.shared:
                    rows = (
                        stage_bucketed(rows, _BUCKET_KEYS[name])
                        if name in _BUCKET_KEYS
                        else stage(rows)
                    )
                warehouse._built[name] = rows
            return warehouse._built[name]

    return property(get)


class Warehouse:
    """The tables that follow from one folder of inputs. A job pays only for those it touches.

    Args:
        data_dir: The folder of input tables.
        settings: The parameters of the run.
        shared: Tables that the job reads more than once. These are computed once and staged.
        given: Rows to use in place of input tables, by table name.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        settings: Settings = DEFAULTS,
        shared: Collection[str] = (),
        given: Mapping[str, DataFrame] | None = None,
    ):
        limit_codegen_method_size(spark)
        self.given = given or {}
        self.spark = spark
        self.data_dir = data_dir
        self.settings = settings
        # The roster grows with the business, so joins must know its true size before they broadcast it.
        self.shared = {"staff", *shared}
        self._built: dict[str, object] = {}
        self._locks: dict[str, Lock] = {}

    def read(self, declared: schemas.Input) -> DataFrame:
        if declared.name in self.given:
            return self.given[declared.name]
        return read_input(self.spark, self.data_dir, declared)

    def adopt(self, name: str, stored: DataFrame) -> None:
        """Take a table from stored rows that were computed before, and derive the others from those."""
        self._built[name] = stored
        self.shared.add(name)

    def computed(self, rows: DataFrame) -> DataFrame:
        """Compute rows in full and in their order, unless they are a shared table and so already are."""
        return (
            rows
            if any(rows is self._built.get(name) for name in self.shared)
            else checkpoint(rows)
        )

    # Dimensions

    @_table
    def calendar(self) -> WorkCalendar:
        return catalogues.build_work_calendar(self.read(schemas.LOOKUP_LISTS))

    @_table
    def state_classes(self) -> DataFrame:
        return catalogues.state_classes(self.read(schemas.LOOKUP_LISTS))

    @_table
    def tree(self) -> DataFrame:
        return taxonomy.build_current_taxonomy(self.read(schemas.TAXONOMY_SHEETS))

    @_table
    def tree_versions(self) -> DataFrame:
        return taxonomy.tree_versions(self.read(schemas.TAXONOMY_SHEETS))

    @_table
    def skills(self) -> DataFrame:
        return catalogues.build_skill_dimension(self.read(schemas.SKILLS))

    @_table
    def staff(self) -> DataFrame:
        return roster.build_staff_dimension(self.read(schemas.ROSTER), self.settings)

    @_table
    def staff_snapshots(self) -> DataFrame:
        return roster.build_active_snapshots(self.read(schemas.ROSTER))

    @_table
    def staff_history(self) -> DataFrame:
        return roster.history(self.staff_snapshots)

    # Cases

    @_table
    def comments(self) -> DataFrame:
        return tickets.get_latest_comments(
            self.read(schemas.COMMENTS), self.settings.chronological_comments
        )

    @_table
    def comments_by_case(self) -> Bucketed:
        """The comments as cases look them up, in the partitions in which the latest ones were chosen."""
        return self._serving_cases(self.comments, "case_id")

    @_table
    def distinct_case_rows(self) -> DataFrame:
        return deduplicate_wide(self.read(schemas.CASES))

    @_table
    def cases(self) -> DataFrame:
        """One row per case and export file."""
        return self._per_case_if_asked(
            tickets.clean_service_cases(self.distinct_case_rows)
        )

    @_table
    def cases_with_repeats(self) -> DataFrame:
        """For steps that repeats within a file cannot affect. It spares them a shuffle of every column."""
        if self.settings.one_row_per_case:
            return self.cases
        return tickets.clean_service_cases(self.read(schemas.CASES))

    @_table
    def current_cases(self) -> DataFrame:
        """Each case as last exported. Reports read few of its columns, and only those are shuffled."""
        return tickets.get_latest_cases(
            tickets.clean_service_cases(deduplicate_by_digest(self.read(schemas.CASES)))
        )

    @_table
    def current_cases_with_targets(self) -> DataFrame:
        return case_rules.with_targets(
            self.current_cases, taxonomy.deduplicate_reasons(self.tree)
        )

    @_table
    def case_facts(self) -> DataFrame:
        return case_rules.case_facts(
            self.cases,
            tree=self.tree,
            calendar=self.calendar,
            contacts=self.contacts_by_id,
            comments=self.comments_by_case,
            staff=self.staff,
            skills=self.skills,
            settings=self.settings,
        )

    # Contacts

    @_table
    def contacts(self) -> DataFrame:
        exported = self.read(schemas.CONTACTS)
        if self.settings.first_seen_contacts:
            return contact_rules.earliest_contacts(exported)
        return contact_rules.latest_contacts(exported)

    @_table
    def contacts_by_id(self) -> Bucketed:
        """The contacts as cases and surveys look them up. None of those joins shuffles them again."""
        return self._serving_cases(self.contacts, "contact_id")

    @_table
    def identified_contacts(self) -> DataFrame:
        return contact_rules.with_first_case(
            self.contacts, self.cases_with_repeats, self.tree
        )

    @_table
    def visits(self) -> DataFrame:
        return contact_rules.compute_repeat_measures(
            self.identified_contacts, self.settings
        )

    @_table
    def contact_facts(self) -> DataFrame:
        solved = contact_rules.with_first_case(
            self.contacts, self.cases_with_repeats, self.tree, self.comments
        )
        return contact_rules.contact_facts(
            solved, skills=self.skills, staff=self.staff, settings=self.settings
        )

    # Intervals and surveys

    @_table
    def agent_intervals(self) -> DataFrame:
        return intervals.agent_intervals(self.read(schemas.AGENT_INTERVALS))

    @_table
    def agent_state_facts(self) -> DataFrame:
        return intervals.agent_state_facts(
            self.agent_intervals,
            calendar=self.calendar,
            staff=self.staff,
            classes=self.state_classes,
            tidy_keys=self.settings.tidy_keys,
        )

    @_table
    def queue_intervals(self) -> DataFrame:
        return intervals.queue_intervals(self.read(schemas.QUEUE_INTERVALS))

    @_table
    def queue_facts(self) -> DataFrame:
        return intervals.queue_facts(
            self.queue_intervals,
            skills=self.skills,
            staff=self.staff,
            tidy_keys=self.settings.tidy_keys,
        )

    @_table
    def survey_sessions(self) -> DataFrame:
        return surveys.normalize_surveys(self.read(schemas.SURVEYS))

    @_table
    def survey_facts(self) -> DataFrame:
        return surveys.survey_facts(
            self.survey_sessions,
            contacts=self.contacts_by_id,
            cases=self.case_facts,
            skills=self.skills,
            staff=self.staff,
            tidy_keys=self.settings.tidy_keys,
        )

    # Sales

    @_table
    def sales_cases(self) -> DataFrame:
        return self._per_case_if_asked(
            tickets.sales_cases(self.distinct_case_rows, self.settings.zone)
        )

    @_table
    def sales_case_facts(self) -> DataFrame:
        return sale_rules.sales_case_facts(
            self.sales_cases,
            versions=self.tree_versions,
            contacts=self.contacts_by_id,
            skills=self.skills,
            staff=self.staff,
            tidy_keys=self.settings.tidy_keys,
        )

    @_table
    def sales(self) -> DataFrame:
        exported = self.read(schemas.SALES)
        return sale_rules.union_feeds(
            [
                sale_rules.get_latest_sales(exported, feed, self.settings)
                for feed in schemas.FEEDS
            ]
        )

    @_table
    def candidate_cases(self) -> DataFrame:
        """The sales cases as every feed sees them, read from a staged table in either case."""
        candidates = attribution.candidate_cases(
            self.sales_case_facts, attribution.CASE_DETAILS
        )
        return candidates if "sales_case_facts" in self.shared else stage(candidates)

    @_table
    def candidates_by_feed(self) -> DataFrame:
        """The cases that each feed can match. If this is shared, the others are shuffled once, not once per feed."""
        feeds = []
        for feed, declared in schemas.FEEDS.items():
            # A feed that lacks a column fails when its own table is built, and must not stop those before it.
            with suppress(MissingColumnsError):
                feeds.append(
                    sale_rules.parse_sales(self.read(declared), feed, self.settings)
                )
        return attribution.candidates_by_feed(self.candidate_cases, feeds)

    def feed_facts(self, feed: str) -> DataFrame:
        """The table of one sales feed, ordered by customer with the newest sale first."""
        sold = sale_rules.get_latest_sales(
            self.read(schemas.FEEDS[feed]), feed, self.settings
        ).drop("sold_local")
        if self.settings.best_case_only:
            judged = attribution.attribute_to_best_case(
                sold, self.sales_case_facts, attribution.CASE_DETAILS
            )
        elif "candidates_by_feed" in self.shared:
            candidates = self.candidates_by_feed.filter(F.col("feed") == feed).drop(
                "feed"
            )
            judged = attribution.attribute_to_all_cases(sold, candidates)
        else:
            judged = attribution.attribute_to_all_cases(sold, self.candidate_cases)
        ties = ["source_file", "row_no", "case_file", "case_row"]
        # Sorting samples its input first, which should not mean joining twice.
        return stage(judged.drop("feed")).orderBy(
            F.asc_nulls_last("customer_id"), F.desc_nulls_last("sold_at"), *ties
        )

    def _serving_cases(self, table: DataFrame, key: str) -> Bucketed:
        return Bucketed.serving(
            tickets.clean_service_cases(self.read(schemas.CASES)), table, key
        )

    def _per_case_if_asked(self, cases: DataFrame) -> DataFrame:
        return (
            tickets.get_latest_cases(cases) if self.settings.one_row_per_case else cases
        )
