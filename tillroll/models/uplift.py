"""Estimation of the causal effect of loyalty membership on spend.

Comparing members with non-members overstates the effect, because engaged customers self-select into
the scheme. So does a pre/post comparison, because many join during an already active period.
Instead, each member's join date is matched with control dates on which other customers could have
joined but had not, by month, whether they visited that day, and purchase history (risk-set
matching; Li, Propert and Rosenbaum, 2001). The uplift is the difference-in-differences in spend
between the two groups.

This assumes that joining is effectively random among customers with the same history. Some controls
join soon afterwards, which makes the estimate slightly conservative.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import null_to_zero
from tillroll.loyalty.sales import days_since_joining, priced_sales
from tillroll.operators.ranking import top_per_group
from tillroll.operators.skew import skew_join
from tillroll.sources.outputs import materialize
from tillroll.sources.tables import Source, Tables, open_tables

# Matching falls back to the next coarser stratum if one has fewer control customers than this.
MIN_COMPARISON_CUSTOMERS = 3

_STRATA_FINEST_FIRST = (
    (
        "ever_bought",
        "visited",
        "recent_visits",
        "recent_spend",
        "earlier_visits",
        "month",
    ),
    ("ever_bought", "visited", "recent_visits", "recent_spend", "earlier_visits"),
    ("ever_bought", "visited", "recent_spend"),
    ("ever_bought", "visited"),
    (),
)


def membership_causal_uplift(
    spark: SparkSession, source: Source, days: int = 30
) -> DataFrame:
    """Estimate the incremental dollars per new member in the ``days`` days after joining.

    Returns one row per monthly cohort, plus an ``all`` row. A member is measured if the sales data
    covers their pre- and post-periods and at least one control exists. The rest, including those
    with no join date, are counted in ``unmeasured_members``. ``spend_after`` is the mean spend of
    measured members, and ``expected_spend`` is the counterfactual had they not joined. The standard
    error is clustered by customer, since a customer can be used in several comparisons.
    """
    tables = open_tables(spark, source)
    opportunities = _cap_outlier_spend(
        materialize(_join_opportunities(tables, days), "chances-to-join")
    )
    stratum_keys = [
        F.xxhash64(F.lit(len(columns)), *columns) for columns in _STRATA_FINEST_FIRST
    ]
    stratified = opportunities.select(
        "*", F.posexplode(F.array(*stratum_keys)).alias("level", "stratum")
    )
    controls = stratified.filter(~F.col("joined"))
    members = materialize(
        _match_strata(stratified.filter("joined"), controls), "matched-members"
    )
    members = members.withColumn("cohort", _explode_with_all_cohort(F.col("month")))

    diff_in_diff = F.col("after") - F.col("before") - F.col("usual_change")
    control_weights = members.groupBy("cohort", "stratum", "usual_change").agg(
        (-F.sum(1 / F.col("occasions"))).alias("weight")
    )
    customer_totals = (
        skew_join(controls, control_weights, "stratum")
        .unionByName(members.withColumn("weight", F.lit(1.0)), allowMissingColumns=True)
        .groupBy("cohort", "customer_id")
        .agg(
            F.count_if("joined").alias("joins"),
            F.bool_or(~F.col("joined")).alias("compared"),
            F.sum(F.when(F.col("joined"), F.col("after"))).alias("after"),
            F.sum(F.col("weight") * diff_in_diff).alias("excess"),
        )
    )
    join_month = F.coalesce(F.date_format("join_date", "yyyy-MM"), F.lit("unknown"))
    cohort_sizes = (
        tables["members"]
        .select(_explode_with_all_cohort(join_month).alias("cohort"))
        .groupBy("cohort")
        .count()
    )
    num_measured = null_to_zero("measured_members")
    return cohort_sizes.join(
        _estimate_uplift(customer_totals), "cohort", "left"
    ).select(
        "cohort",
        num_measured.alias("measured_members"),
        (F.col("count") - num_measured).alias("unmeasured_members"),
        null_to_zero("comparison_customers").alias("comparison_customers"),
        "spend_after",
        (F.col("spend_after") - F.col("uplift")).alias("expected_spend"),
        "uplift",
        "standard_error",
    )


def _join_opportunities(tables: Tables, days: int) -> DataFrame:
    """Return the dates on which customers could have enrolled, with pre- and post-period dollars.

    These are the join date, every visit date, and one sampled date per month to represent days
    without a visit, provided the customer started the day as a non-member. Both periods exclude
    the date itself and must fall within the date range of the sales data.
    """
    sales = tables["restaurant_sales"]
    min_date, max_date = sales.agg(F.min("order_date"), F.max("order_date")).first()
    start_date = F.date_add(F.lit(min_date), days)
    end_date = F.date_sub(F.lit(max_date), days)
    months = F.sequence(
        F.trunc(F.lit(min_date), "month"),
        F.trunc(F.lit(max_date), "month"),
        F.expr("INTERVAL 1 MONTH"),
    )

    def sample_date(month: Column) -> Column:
        day_offset = F.pmod(F.xxhash64("customer_id", month), F.day(F.last_day(month)))
        return F.date_add(month, day_offset.cast("int"))

    visits = F.coalesce("visits", F.array())
    non_visit_dates = F.array_except(
        F.array_append(F.transform(months, sample_date), F.col("join_date")),
        visits["order_date"],
    )
    non_visits = F.transform(
        non_visit_dates,
        lambda day: F.struct(day.alias("order_date"), F.lit(None).alias("cents")),
    )
    window = Window.partitionBy("customer_id").orderBy(F.unix_date("order_date"))
    pre_window = window.rangeBetween(-days, -1)
    post_window = window.rangeBetween(1, days)
    return (
        priced_sales(tables)
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", "order_date")
        .agg(null_to_zero(F.sum("cents")).alias("cents"))
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("order_date", "cents")).alias("visits"))
        .join(
            tables["members"].withColumn("enrolled", F.lit(True)), "customer_id", "full"
        )
        .withColumn("ever_bought", F.isnotnull("visits"))
        .select("*", F.inline(F.concat(visits, non_visits)))
        .drop("visits")
        .withColumns(
            {
                "before": null_to_zero(F.sum("cents").over(pre_window)) / 100,
                "after": null_to_zero(F.sum("cents").over(post_window)) / 100,
                "recent_visits": F.count("cents").over(pre_window),
                "earlier_visits": _log2_bucket(F.count("cents").over(window)),
            }
        )
        .filter(F.isnull("enrolled") | (days_since_joining() <= 0))
        .filter(F.col("order_date").between(start_date, end_date))
        .withColumns(
            {
                "joined": days_since_joining().eqNullSafe(0),
                "visited": F.isnotnull("cents"),
                "month": F.date_format("order_date", "yyyy-MM"),
                "recent_spend": _log2_bucket(F.col("before")),
            }
        )
        .select("customer_id", "joined", "before", "after", *_STRATA_FINEST_FIRST[0])
    )


def _cap_outlier_spend(opportunities: DataFrame) -> DataFrame:
    """Cap pre-period spend at a level several customers reach, scaling post-period spend to match.

    A widely shared loyalty card then counts as one high spender, so its trend cannot dominate.
    """
    peaks = opportunities.groupBy("customer_id").agg(F.max("before").alias("peak"))
    top_spenders = peaks.orderBy(F.desc("peak")).take(MIN_COMPARISON_CUSTOMERS)
    cap = min((row.peak for row in top_spenders if row.peak > 0), default=0)
    scale = F.when(F.col("before") > cap, cap / F.col("before")).otherwise(1)
    return opportunities.withColumns(
        {period: F.col(period) * scale for period in ("before", "after")}
    )


def _match_strata(members: DataFrame, controls: DataFrame) -> DataFrame:
    """Match each member to their finest stratum with enough control customers, or the coarsest."""
    has_enough_controls = F.count_distinct("customer_id") >= MIN_COMPARISON_CUSTOMERS
    strata = controls.groupBy("stratum").agg(
        F.avg(F.col("after") - F.col("before")).alias("usual_change"),
        F.count("*").alias("occasions"),
        has_enough_controls.alias("is_common"),
    )
    is_coarsest = F.col("level") == len(_STRATA_FINEST_FIRST) - 1
    candidates = skew_join(members, strata, "stratum").filter(
        F.col("is_common") | is_coarsest
    )
    return top_per_group(candidates, ["customer_id"], ["level"])


def _estimate_uplift(customer_totals: DataFrame) -> DataFrame:
    num_members = F.sum("joins")
    excess = F.col("excess")
    uplift = F.sum(excess) / num_members
    sum_squared_errors = (
        F.sum(excess**2)
        - 2 * uplift * F.sum(excess * F.col("joins"))
        + uplift**2 * num_members
    )
    return customer_totals.groupBy("cohort").agg(
        num_members.alias("measured_members"),
        F.count_if("compared").alias("comparison_customers"),
        (F.sum("after") / num_members).alias("spend_after"),
        uplift.alias("uplift"),
        (F.sqrt(F.abs(sum_squared_errors)) / num_members).alias("standard_error"),
    )


def _explode_with_all_cohort(cohort: Column) -> Column:
    return F.explode(F.array(cohort, F.lit("all")))


def _log2_bucket(amount: Column) -> Column:
    """Bucket ``amount`` into bins that double in width: [0, 1), [1, 3), [3, 7) and so on."""
    return F.floor(F.log2(amount + 1))
