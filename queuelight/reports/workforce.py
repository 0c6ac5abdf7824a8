"""Workforce reports: agent time, attendance, performance, attrition and staffing requirements."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelight.functions import queueing
from queuelight.functions.numbers import zero_if_null
from queuelight.functions.text import is_present, plain, tidy
from queuelight.functions.times import half_hour_of, month_start
from queuelight.functions.workdays import WorkCalendar
from queuelight.operators.dedup import top_n_per_key
from queuelight.operators.graphs import shortest_paths, subtree_totals
from queuelight.operators.joins import lookup
from queuelight.operators.windows import with_window_measures, position
from queuelight.plans.warehouse import Warehouse
from queuelight.settings import DEFAULTS, Settings
from queuelight.sources.schemas import ROSTER
from queuelight.tables.contacts import VOICE
from queuelight.tables.intervals import agent_states
from queuelight.tables.roster import EMPLOYEE_KEY, build_employment_snapshots
from queuelight.tables.surveys import score
from queuelight.tables.tickets import YES
from queuelight.workspace import stage

_IDLE_STATE = "agent idle time"
# Exported as a state, but its value is a contact count rather than a duration in seconds.
_MISSED_CONTACTS = "contacts missed"
_VOICE_THRESHOLD_SECONDS = 20
_OTHER_THRESHOLD_SECONDS = 180
_INTERVAL_SECONDS = 1800


def agent_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logged, occupied and idle time and the resulting occupancy per agent and day."""
    warehouse = Warehouse(spark, data_dir)
    busy_states = (
        warehouse.state_classes.filter(F.col("occupied") == "SI")
        .select("state", "occupied")
        .distinct()
    )
    durations = lookup(
        _agent_state_durations(warehouse, WorkCalendar()),
        busy_states,
        {"state": "state"},
        ["occupied"],
    )
    occupied = _sum_seconds_where(F.col("occupied").isNotNull())
    idle = _sum_seconds_where(F.col("state") == _IDLE_STATE)
    return durations.groupBy("agent", "work_date").agg(
        F.sum("seconds").alias("logged_seconds"),
        occupied.alias("occupied_seconds"),
        idle.alias("idle_seconds"),
        F.try_divide(occupied, occupied + idle).alias("occupancy"),
        F.min("start_time").alias("first_interval"),
        F.max("start_time").alias("last_interval"),
    )


def billable_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly billable hours per billed service, using each agent's service as of the day worked."""
    warehouse = Warehouse(spark, data_dir)
    billable = F.col("billable") == "SI"
    agent_days = _agent_state_durations(warehouse, warehouse.calendar).groupBy(
        "agent", "work_date"
    )
    agent_days = agent_days.agg(
        _sum_seconds_where(billable).alias("billed"),
        _sum_seconds_where(~billable).alias("other"),
    )
    # Employees can share a login, so pick one service per login and day to avoid double counting in the join.
    by_login = warehouse.staff_history.groupBy(
        F.lower("login").alias("agent"), F.col("load_date").alias("work_date")
    )
    services = by_login.agg(F.min("servicio_factura").alias("billed_service"))
    return (
        agent_days.join(services, ["agent", "work_date"], "left")
        .groupBy(month_start("work_date").alias("work_month"), "billed_service")
        .agg(
            (F.sum("billed") / 3600).alias("billable_hours"),
            (F.sum("other") / 3600).alias("other_hours"),
            F.count_distinct("agent").alias("agents"),
        )
    )


def staff_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each day's active staff with logged time, marking each login as present, absent or unrostered.

    Logins are matched ignoring padding, accents and case. A day with no rows in one of the two sources is
    marked ``no_roster`` or ``no_activity``, so that a missing export is not reported as a day of absences.
    """
    warehouse = Warehouse(spark, data_dir)
    join_keys = ["login", "work_date"]
    by_login = warehouse.staff_history.groupBy(
        F.lower(plain("login")).alias("login"), "load_date"
    )
    roster = stage(
        by_login.agg(F.min(F.struct("servicio", "jefe_inmediato"))).toDF(
            *join_keys, "post"
        )
    )
    logged = (
        _agent_state_durations(warehouse, WorkCalendar())
        .filter(F.col("seconds") > 0)
        .select("agent", "work_date")
    )
    logged = logged.distinct().select(
        F.lower(plain("agent")).alias("login"), "work_date", F.lit(True).alias("worked")
    )
    activity = stage(logged.filter(is_present("login")).distinct())

    def build_date_flags(df: DataFrame, flag_name: str) -> DataFrame:
        # One row per date, so this is small enough to broadcast.
        return F.broadcast(
            df.select("work_date", F.lit(True).alias(flag_name)).distinct()
        )

    attendance = (
        F.when(F.col("has_roster").isNull(), "no_roster")
        .when(F.col("has_activity").isNull(), "no_activity")
        .when(F.col("post").isNull(), "unrostered")
        .when(F.col("worked"), "present")
        .otherwise("absent")
    )
    return (
        roster.filter(is_present("login"))
        .join(activity, join_keys, "full")
        .join(build_date_flags(roster, "has_roster"), "work_date", "left")
        .join(build_date_flags(activity, "has_activity"), "work_date", "left")
        .select(*join_keys, "post.*", attendance)
        .toDF(*join_keys, "service", "supervisor", "attendance")
    )


def agent_scorecard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute monthly handling, resolution, offer and satisfaction metrics per agent, ranked within the team."""
    warehouse = Warehouse(spark, data_dir, settings)
    # Pre-aggregate cases and surveys to one row per contact to avoid join fan-out.
    cases = warehouse.current_cases.groupBy("contact_id").agg(
        F.count("*").alias("cases"),
        F.count_if(F.col("resolved") == YES).alias("resolved_cases"),
        F.count_if(F.col("offer") == YES).alias("accepted_offers"),
    )
    ratings = warehouse.survey_sessions.groupBy(
        F.col("session_id").alias("contact_id")
    ).agg(
        F.sum(score("satisfaction")).alias("points"),
        F.count(score("satisfaction")).alias("ratings"),
    )
    handled = (
        warehouse.contacts.filter(is_present("agent") & F.col("start_date").isNotNull())
        .join(cases.filter(is_present("contact_id")), "contact_id", "left")
        .join(ratings.filter(is_present("contact_id")), "contact_id", "left")
    )
    metrics = {
        "contacts": F.count("*"),
        "mean_talk_seconds": F.avg("talk_seconds"),
        **{
            name: zero_if_null(F.sum(name))
            for name in ("cases", "resolved_cases", "accepted_offers")
        },
        "mean_satisfaction": F.try_divide(F.sum("points"), F.sum("ratings")),
    }
    monthly = handled.groupBy(
        F.lower("agent").alias("agent"), month_start("start_date").alias("work_month")
    ).agg(*(metric.alias(name) for name, metric in metrics.items()))
    logins = top_n_per_key(
        warehouse.staff.withColumn("login", F.lower("login")), ["login"], ["roster_id"]
    )
    scorecards = stage(lookup(monthly, logins, {"agent": "login"}, ["supervisor"]))

    order_by = [-F.col("resolved_cases"), "agent"]
    ranked = with_window_measures(
        scorecards,
        ["supervisor", "work_month"],
        order_by,
        place=position(),
        tie=position("resolved_cases"),
    )
    rank = (F.col("place") - F.col("tie") + 1).alias("team_rank")
    return ranked.select("agent", "work_month", "supervisor", *metrics, rank)


def supervisor_hierarchy(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up headcount and handled contacts over each supervisor's direct and indirect reports."""
    warehouse = Warehouse(spark, data_dir, settings)
    return roll_up_teams(warehouse.staff, warehouse.contacts)


def roll_up_teams(staff: DataFrame, contacts: DataFrame) -> DataFrame:
    """Return team totals per manager. Cycles, duplicate names and shared logins do not cause double counting.

    Each tree-shaped part of the hierarchy is pre-aggregated and added to its supervisor's team as one total. The
    transitive closure is computed only for employees at or above a shared path, shared login or cycle.
    """
    reports = staff.filter(is_present("agent_name") & is_present("supervisor")).filter(
        "agent_name != supervisor"
    )
    edges = stage(
        reports.selectExpr("agent_name AS node", "supervisor AS manager").distinct()
    )
    logins = (
        staff.filter(is_present("login"))
        .selectExpr("agent_name AS node", "lower(login) AS login")
        .distinct()
    )
    contact_counts = contacts.groupBy(F.lower("agent").alias("login")).agg(
        F.count("*").alias("load")
    )
    login_stats = (
        logins.groupBy("login")
        .agg((F.count("*") > 1).alias("shared"))
        .join(contact_counts, "login")
    )
    logins = stage(lookup(logins, login_stats, {"login": "login"}, ["shared", "load"]))

    manager_counts = edges.groupBy("node").agg(F.count("*").alias("managers"))
    counted_edges = edges.join(manager_counts, "node")
    has_one_manager = F.col("managers") == 1
    node_attributes = (
        counted_edges.select(
            "node",
            F.when(has_one_manager, F.col("manager")).alias("parent"),
            (~has_one_manager).alias("shared"),
        )
        .unionByName(
            counted_edges.select(
                F.col("manager").alias("node"), (~has_one_manager).alias("shared")
            ),
            allowMissingColumns=True,
        )
        .unionByName(logins, allowMissingColumns=True)
    )
    unshared_load = zero_if_null(F.sum(F.when(~F.col("shared"), F.col("load")))).alias(
        "load"
    )
    any_shared = F.max("shared").alias("tangled")
    nodes = stage(
        node_attributes.groupBy("node").agg(
            F.max("parent").alias("parent"), unshared_load, any_shared
        )
    )
    edge_totals = stage(edges.join(subtree_totals(nodes), "node"))

    subtrees = edge_totals.filter("NOT tangled").selectExpr(
        "manager", "size", "depth + 1 AS depth", "load"
    )
    closure = shortest_paths(
        edge_totals.filter("tangled").selectExpr("node AS source", "manager AS target")
    )
    closure = closure.selectExpr("source AS node", "target AS manager", "steps")
    aggregations = (
        F.sum("size").alias("size"),
        F.max("depth").alias("depth"),
        F.sum("load").alias("load"),
    )
    node_totals = (
        nodes.select("node", F.lit(1), F.lit(0), "load")
        .union(subtrees)
        .toDF("node", "size", "depth", "load")
    )
    node_totals = closure.join(node_totals.groupBy("node").agg(*aggregations), "node")
    shared_loads = (
        closure.join(logins.filter("shared"), "node")
        .select("manager", "login", "load")
        .distinct()
    )
    subtotals = subtrees.union(
        node_totals.selectExpr("manager", "size", "depth + steps", "load")
    )
    teams = (
        subtotals.union(shared_loads.selectExpr("manager", "0", "0", "load"))
        .groupBy("manager")
        .agg(*aggregations)
    )
    return teams.join(edges.groupBy("manager").count(), "manager").selectExpr(
        "manager",
        "size AS team_size",
        "count AS direct_reports",
        "depth AS levels",
        "load AS team_contacts",
    )


def staff_attrition(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute headcount, joiners and permanent leavers per month and service.

    Holidays, sick leave and training count as employment. An employee joins on the first roster snapshot
    that shows them employed and leaves after the last. The earliest snapshot has no joiners and the latest
    has no leavers, since there is no data beyond them.
    """
    roster = Warehouse(spark, data_dir).read(ROSTER)
    first_sheet_date, last_sheet_date = map(
        F.lit, roster.agg(F.min("sheet_date"), F.max("sheet_date")).first()
    )
    snapshots = build_employment_snapshots(roster, settings)
    assignments = snapshots.groupBy(
        *EMPLOYEE_KEY,
        month_start("sheet_date").alias("work_month"),
        tidy("servicio").alias("service")
    ).agg(F.min("sheet_date").alias("since"), F.max("sheet_date").alias("until"))
    employee_window = Window.partitionBy(*EMPLOYEE_KEY)
    since = F.col("since")
    until = F.col("until")
    flagged = assignments.withColumns(
        {
            "joins": (since == F.min(since).over(employee_window))
            & (since > first_sheet_date),
            "leaves": (until == F.max(until).over(employee_window))
            & (until < last_sheet_date),
        }
    )
    monthly = flagged.groupBy("work_month", "service").agg(
        F.count("*").alias("headcount"),
        F.count_if("joins").alias("joiners"),
        F.count_if("leaves").alias("leavers"),
    )
    return monthly.withColumn("attrition_rate", F.col("leavers") / F.col("headcount"))


def staffing_requirement(
    spark: SparkSession,
    data_dir: str,
    target: float = 0.8,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Estimate the agents required per channel and half-hour interval to meet the ``target`` service level."""
    contacts = Warehouse(spark, data_dir, settings).contacts
    contacts = contacts.filter(is_present("channel") & F.col("started_at").isNotNull())
    intervals = contacts.groupBy(
        "channel", half_hour_of("started_at").alias("interval_start")
    ).agg(
        F.count("*").alias("contacts"),
        F.avg(F.when(F.col("talk_seconds") > 0, F.col("talk_seconds"))).alias(
            "mean_talk_seconds"
        ),
        F.count_distinct(F.when(is_present("agent"), F.lower("agent"))).alias(
            "agents_seen"
        ),
    )
    mean_talk_seconds = F.col("mean_talk_seconds")
    threshold = F.when(F.col("channel") == VOICE, _VOICE_THRESHOLD_SECONDS).otherwise(
        _OTHER_THRESHOLD_SECONDS
    )
    return (
        intervals.filter(mean_talk_seconds.isNotNull())
        .withColumn(
            "traffic", F.col("contacts") * mean_talk_seconds / _INTERVAL_SECONDS
        )
        .withColumn(
            "need",
            queueing.agents_needed(
                F.col("traffic"), mean_talk_seconds, threshold, target
            ),
        )
        .select(
            "channel",
            "interval_start",
            "contacts",
            "mean_talk_seconds",
            "traffic",
            F.col("need.agents").alias("agents_needed"),
            "need.service_level",
            "agents_seen",
        )
    )


def _agent_state_durations(warehouse: Warehouse, calendar: WorkCalendar) -> DataFrame:
    """Return agent state durations without the roster and class joins, whose duplicate keys would inflate totals."""
    intervals = warehouse.agent_intervals.filter(
        is_present("agent") & F.col("work_date").isNotNull()
    )
    return agent_states(intervals, calendar).filter(F.col("state") != _MISSED_CONTACTS)


def _sum_seconds_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("seconds"))))
