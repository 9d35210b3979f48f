"""Plan side: scope the planning view, pass package terms down to their
children, and flatten the result into the plan used for costing.

A *package* row holds one budget for several *child* rows that point to it
through ``package_id`` (the package's ``placement_key``).  A *standalone* row
carries its own budget.  Package rows themselves are never delivered against
and are dropped from the flat plan once their terms are passed on.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrecon.functions import enum_text, month_label
from adrecon.operators.joins import left_join_skipping_nulls

INTERACTIVE = "Interactive"

# The four planned terms a child takes from its package.
PACKAGE_TERMS = ["cost_method", "planned_cost", "planned_impressions", "placement_rate"]

PLAN_COLUMNS = [
    "snapshot_date",
    "month",
    "publisher",
    "product",
    "campaign",
    "placement",
    "placement_number",
    "cost_method",
    "package_type",
    "package_id",
    "adserver_placement_id",
    "planned_cost",
    "planned_impressions",
    "placement_rate",
]


class ConflictingPackageError(RuntimeError):
    """Two package rows of one package and month disagree on their terms."""


def scope_placements(
    placements: DataFrame,
    client: str | None,
    month: date | None = None,
    since: date | None = None,
    media: str = INTERACTIVE,
) -> DataFrame:
    """Rows of one client and medium for one plan month, or from a month on;
    those of every client if ``client`` is None.

    Comparisons are exact (case and blanks matter), so they reach the scan as
    pushed-down filters; rows with NULL in a compared column drop out.
    """
    if (month is None) == (since is None):
        raise ValueError("pass exactly one of month and since")
    cond = F.col("media_name") == F.lit(media)
    if client is not None:
        cond = (F.col("client_name") == F.lit(client)) & cond
    if month is not None:
        cond = cond & (F.col("plan_month") == F.lit(month))
    else:
        cond = cond & (F.col("plan_month") >= F.lit(since))
    return placements.filter(cond)


def split_packages(scoped: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(packages, others)``: package rows, and rows of any other non-NULL
    type.  Types compare case-insensitively without trailing blanks; a NULL
    type lands in neither."""
    kind = enum_text("package_type")
    return scoped.filter(kind == "package"), scoped.filter(kind != "package")


def package_roles(scoped: DataFrame) -> DataFrame:
    """One row per scoped row with a type: placement_key, plan_month and role
    ('package' or 'other')."""
    kind = enum_text("package_type")
    return scoped.filter(F.col("package_type").isNotNull()).select(
        "placement_key",
        "plan_month",
        F.when(kind == "package", F.lit("package")).otherwise(F.lit("other")).alias("role"),
    )


def package_terms(packages: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """One row per (package, month) with the terms children inherit.

    ``within`` names columns that packages and children must have alike too,
    such as the client where several clients' plans are built together.

    Identical repeated package rows count once.  Rows of one package and month
    that disagree make the job fail when it runs: the check is a filter inside
    the same plan, so it needs no separate pass over the data.
    """
    terms = F.struct(*[F.col(t) for t in PACKAGE_TERMS])
    # The smallest and largest term set of a package-month are equal exactly
    # when all its rows agree; one aggregate both checks and picks the terms.
    grouped = packages.groupBy(*within, "placement_key", "plan_month").agg(
        F.min(terms).alias("_terms"), F.max(terms).alias("_terms_max")
    )
    message = F.concat(
        F.lit("conflicting package rows for package "),
        F.col("placement_key").cast("string"),
        F.lit(" in "),
        F.col("plan_month").cast("string"),
    )
    checked = grouped.filter(
        F.when(~F.col("_terms").eqNullSafe(F.col("_terms_max")), F.raise_error(message)).otherwise(
            F.lit(True)
        )
    )
    return checked.select(
        F.col("placement_key").alias("_pkg_key"),
        F.col("plan_month").alias("_pkg_month"),
        *[F.col(c).alias("_pkg_" + c) for c in within],
        *[F.col("_terms." + t).alias("_pkg_" + t) for t in PACKAGE_TERMS],
    )


def inherit_package_terms(others: DataFrame, packages: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Give each row the terms of its package in the same month.

    With a match the package's cost method, planned cost, planned impressions
    and rate replace the row's own, NULLs included (a child's whole budget is
    the package's; the split happens when pricing).  Rows without a match (no
    package id, orphans, package absent that month) keep their own terms.
    Row count and all other columns are unchanged.
    """
    terms = package_terms(packages, within)
    keys = [("package_id", "_pkg_key"), ("plan_month", "_pkg_month")] + [(c, "_pkg_" + c) for c in within]
    joined = left_join_skipping_nulls(others, terms, keys)
    matched = F.col("_pkg_key").isNotNull()
    return joined.select(
        *[
            F.when(matched, F.col("_pkg_" + c)).otherwise(F.col(c)).alias(c)
            if c in PACKAGE_TERMS
            else F.col(c)
            for c in others.columns
        ]
    )


def build_plan(
    placements: DataFrame,
    client: str,
    as_of: date,
    month: date | None = None,
    since: date | None = None,
    media: str = INTERACTIVE,
) -> DataFrame:
    """The flat plan: scoped non-package rows with their package's terms,
    stamped with the extract date and labelled by month ('Jul-2024').

    14 columns in export order; ``placement_key`` is dropped.
    """
    scoped = scope_placements(placements, client, month=month, since=since, media=media)
    packages, others = split_packages(scoped)
    flat = inherit_package_terms(others, packages)
    return flat.select(
        F.lit(as_of).cast("date").alias("snapshot_date"),
        month_label("plan_month").alias("month"),
        *PLAN_COLUMNS[2:],
    )


def build_client_plans(
    placements: DataFrame, as_of: date, since: date, media: str = INTERACTIVE
) -> DataFrame:
    """The flat plans of all clients from ``since`` on: the rows that
    ``build_plan`` gives for each, with ``client_name`` before them."""
    scoped = scope_placements(placements, None, since=since, media=media)
    packages, others = split_packages(scoped)
    flat = inherit_package_terms(others, packages, within=("client_name",))
    return flat.select(
        "client_name",
        F.lit(as_of).cast("date").alias("snapshot_date"),
        month_label("plan_month").alias("month"),
        *PLAN_COLUMNS[2:],
    )


def count_children(plan: DataFrame, child_scope: str = "all", within: tuple[str, ...] = ()) -> DataFrame:
    """Plan rows per package: ``(package_id, child_num)`` over all months, or
    ``(package_id, month, child_num)`` with ``child_scope='month'``.

    Every plan row counts, repeats and rows without an ad-server id included;
    rows without a package id give nothing.  ``within`` is as in
    ``package_terms``.
    """
    keys = [*within, *_child_keys(child_scope)]
    return (
        plan.filter(F.col("package_id").isNotNull())
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("child_num"))
    )


def enrich_plan(plan: DataFrame, child_scope: str = "all", within: tuple[str, ...] = ()) -> DataFrame:
    """Attach each plan row's package child count, then keep the rows the ad
    server can deliver against (non-NULL ad-server placement id).

    Children are counted before the filter, so a child without an ad-server
    id still takes its share of a flat package fee.  13 plan columns (no
    snapshot date) plus ``child_num``; NULL when the row has no package.
    Columns named in ``within``, as in ``package_terms``, come first.
    """
    keys = [*within, *_child_keys(child_scope)]
    counts = count_children(plan, child_scope, within).select(
        *[F.col(k).alias("_cnt_" + k) for k in keys], "child_num"
    )
    joined = left_join_skipping_nulls(plan, counts, [(k, "_cnt_" + k) for k in keys])
    return joined.filter(F.col("adserver_placement_id").isNotNull()).select(
        *within, *PLAN_COLUMNS[1:], "child_num"
    )


def _child_keys(child_scope: str) -> list[str]:
    if child_scope == "all":
        return ["package_id"]
    if child_scope == "month":
        return ["package_id", "month"]
    raise ValueError("child_scope must be 'all' or 'month'")


def orphan_children(scoped: DataFrame) -> DataFrame:
    """Child rows whose package has no scoped package row in the same month.

    reason: 'no_package_id' (NULL package id), 'other_month' (the package
    exists only in other months) or 'no_package'.
    """
    kind = enum_text("package_type")
    children = scoped.filter(kind == "child").select("placement_key", "plan_month", "package_id")
    packages = scoped.filter(kind == "package")
    same_month = packages.select(
        F.col("placement_key").alias("_pk"), F.col("plan_month").alias("_pm")
    ).distinct()
    any_month = packages.select(F.col("placement_key").alias("_ak")).distinct()
    keyed = children.filter(F.col("package_id").isNotNull())
    unmatched = keyed.join(
        same_month,
        (keyed["package_id"] == same_month["_pk"]) & (keyed["plan_month"] == same_month["_pm"]),
        "left_anti",
    )
    tagged = unmatched.join(any_month, unmatched["package_id"] == any_month["_ak"], "left").select(
        "placement_key",
        "plan_month",
        "package_id",
        F.when(F.col("_ak").isNotNull(), F.lit("other_month"))
        .otherwise(F.lit("no_package"))
        .alias("reason"),
    )
    no_id = children.filter(F.col("package_id").isNull()).withColumn(
        "reason", F.lit("no_package_id")
    )
    return tagged.unionByName(no_id)


def duplicate_parents(scoped: DataFrame) -> DataFrame:
    """Package rows repeated for one package and month: how many rows, and
    how many distinct term sets among them (NULL equal to NULL)."""
    terms = F.struct(*[F.col(t) for t in PACKAGE_TERMS])
    packages, _ = split_packages(scoped)
    return (
        packages.groupBy("placement_key", "plan_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(terms).alias("term_sets"))
        .filter(F.col("rows") >= 2)
    )


# Planned terms tracked across plan snapshots.
TRACKED_TERMS = [
    "cost_method",
    "package_type",
    "package_id",
    "planned_cost",
    "planned_impressions",
    "placement_rate",
]

# What identifies a placement-month in the stored plan.
PLAN_ROW_KEY = ["month", "adserver_placement_id", "placement_number"]


def latest_snapshot(stored: DataFrame) -> DataFrame:
    """For each month label, only the rows of its newest snapshot (NULL
    snapshot dates ignored).  The newest date per month is a small
    aggregate joined back with a semi-join, so no task holds a whole month."""
    newest = (
        stored.filter(F.col("snapshot_date").isNotNull())
        .groupBy("month")
        .agg(F.max("snapshot_date").alias("snapshot_date"))
    )
    return stored.join(newest, ["month", "snapshot_date"], "left_semi").select(*stored.columns)


def snapshots_in_force(stored: DataFrame, days: DataFrame) -> DataFrame:
    """For each ``date`` of ``days``, the newest snapshot of its month's plan
    that is not later: date, snapshot_date.  Days before the first are left out.

    Snapshots and days of a month are sorted together and the last snapshot seen
    is carried on, which needs no join on a range of dates.
    """
    snapshots = stored.filter(F.col("snapshot_date").isNotNull()).select("month", "snapshot_date").distinct()
    steps = snapshots.select("month", F.col("snapshot_date").alias("at"), "snapshot_date", F.lit(None).cast("date").alias("date"))
    asked = days.select("date").distinct().select(
        month_label("date").alias("month"), F.col("date").alias("at"), F.lit(None).cast("date").alias("snapshot_date"), "date"
    )
    so_far = Window.partitionBy("month").orderBy("at", F.col("date").asc_nulls_first())
    last = F.last("snapshot_date", ignorenulls=True).over(so_far)
    found = steps.unionByName(asked).withColumn("snapshot_date", last)
    return found.filter(F.col("date").isNotNull() & F.col("snapshot_date").isNotNull()).select("date", "snapshot_date")


def change_history(stored: DataFrame) -> DataFrame:
    """Versions of each placement-month's planned terms across snapshots.

    A placement-month is identified by month, ad-server placement id and
    placement number.  Consecutive snapshots with the same terms form one
    version; ``valid_from`` is the snapshot date the version first appears,
    ``valid_to`` the snapshot date that replaced it (NULL while current), and
    ``is_current`` marks the version in force at the newest snapshot.  A
    placement-month missing from a later snapshot ends its version with
    ``removed = true``; if it returns, a new version starts.  Repeated rows within one snapshot count once.
    """
    key = PLAN_ROW_KEY
    snaps = stored.filter(F.col("snapshot_date").isNotNull())
    terms = F.sort_array(F.collect_set(F.struct(*TRACKED_TERMS)))
    per_snapshot = snaps.groupBy(*key, "snapshot_date").agg(terms.alias("_terms"))
    # Each month's snapshots in order: terms hold until the month's next
    # snapshot, whether that repeats, changes or lacks the placement-month.
    month_snaps = snaps.select("month", "snapshot_date").distinct()
    following = month_snaps.withColumn(
        "_until",
        F.lead("snapshot_date").over(Window.partitionBy("month").orderBy("snapshot_date")),
    )
    w = Window.partitionBy(*key).orderBy("snapshot_date")
    same_terms = F.lag("_terms").over(w).eqNullSafe(F.col("_terms"))
    no_gap = F.lag("_until").over(w).eqNullSafe(F.col("snapshot_date"))
    following = following.select(F.col("month").alias("_m"), F.col("snapshot_date").alias("_s"), "_until")
    in_force = F.col("month").eqNullSafe(F.col("_m")) & (F.col("snapshot_date") == F.col("_s"))
    versioned = per_snapshot.join(following, in_force).withColumn(
        "_starts", (~(same_terms & no_gap)).cast("int")
    )
    versioned = versioned.withColumn("_version", F.sum("_starts").over(w))
    versions = versioned.groupBy(*key, "_version", "_terms").agg(
        F.min("snapshot_date").alias("valid_from"),
        F.max_by("_until", "snapshot_date").alias("valid_to"),
    )
    replaced_at = F.lead("valid_from").over(Window.partitionBy(*key).orderBy("_version"))
    ended = F.col("valid_to").isNotNull()
    return versions.withColumn("_replaced_at", replaced_at).select(
        *key,
        "valid_from",
        "valid_to",
        (~ended).alias("is_current"),
        (ended & ~F.col("_replaced_at").eqNullSafe(F.col("valid_to"))).alias("removed"),
        F.explode("_terms").alias("_t"),
    ).select(*key, "valid_from", "valid_to", "is_current", "removed", "_t.*")
