"""Registry of CLI jobs. Each takes ``(spark, source)`` and returns a DataFrame."""

from tillroll.couriers import fleet, pickups, trips
from tillroll.incremental import customer_totals, dispatches, history
from tillroll.ingest import audit, cleaning, exports, periods, warehouse
from tillroll.ingredients import changes, labels, recipes, usage
from tillroll.loyalty import membership, points, products, spending
from tillroll.loyalty.comparison import compare_points_rules
from tillroll.models import (
    cancellation,
    delivery_time,
    demand,
    lapses,
    suggestions,
    tastes,
    uplift,
)
from tillroll.orders import audience, outcomes, volume
from tillroll.plans import reports
from tillroll.pricing import pay, profit
from tillroll.pricing.comparison import compare_tariffs
from tillroll.streaming import corrections, kitchen, revenue, rewards, shifts

# Publish a set of results and return a summary.
REPORT_JOBS = (
    reports.loyalty_report,
    reports.order_metrics_report,
    reports.courier_report,
    reports.ingredient_report,
    reports.pricing_report,
    reports.run_all_reports,
)

# Validate the source tables or write derived tables.
PREPARATION_JOBS = (
    exports.import_order_exports,
    audit.audit_source_tables,
    warehouse.load_warehouse,
    periods.build_warehouse,
    cleaning.clean_order_lines,
    cleaning.clean_dispatches,
    cleaning.order_facts,
    pay.courier_weekly_pay,
    compare_tariffs,
    compare_points_rules,
)

# Return an exact result.
ANALYSIS_JOBS = (
    spending.total_spend,
    spending.visit_days,
    spending.customer_value_ranking,
    spending.customer_summary,
    products.first_items,
    products.top_item,
    products.favourite_items,
    products.product_pair_affinity,
    membership.first_item_as_member,
    membership.last_items_before_joining,
    membership.spend_before_joining,
    membership.purchases_before_joining,
    membership.member_ledger,
    membership.ranked_ledger,
    membership.membership_before_after,
    membership.member_cohort_retention,
    points.customer_points,
    points.promotion_points,
    points.welcome_week_points,
    points.points_balance_history,
    volume.pizza_count,
    volume.order_count,
    volume.customer_pizza_mix,
    volume.hourly_volume,
    volume.weekday_pizzas,
    volume.weekday_orders,
    volume.weekday_hour_demand,
    outcomes.deliveries_by_runner,
    outcomes.delivered_by_pizza,
    outcomes.largest_delivery,
    outcomes.changes_as_typed,
    outcomes.changed_vs_unchanged,
    outcomes.both_changes,
    outcomes.delivery_customer_profile,
    outcomes.top_cancellation_reasons,
    outcomes.daily_summary,
    fleet.weekly_signups,
    fleet.success_rate,
    fleet.peak_concurrent_deliveries,
    fleet.courier_summary,
    pickups.pickup_minutes_per_pizza,
    pickups.pickup_minutes_per_order,
    pickups.prep_time_by_size,
    pickups.courier_scorecard,
    pickups.prep_time_relationship,
    trips.distance_per_pizza,
    trips.distance_per_order,
    trips.duration_range,
    trips.delivery_speed,
    trips.courier_speed_trend,
    recipes.standard_toppings,
    changes.top_extra,
    changes.top_exclusion,
    changes.topping_swaps,
    changes.frequent_extra_sets,
    changes.topping_summary,
    labels.pooled_pizza_labels,
    labels.pizza_labels,
    labels.pooled_ingredient_lists,
    labels.ingredient_lists,
    usage.pooled_ingredient_usage,
    usage.ingredient_usage,
    usage.daily_topping_demand,
    profit.picked_up_revenue,
    profit.delivered_revenue,
    profit.picked_up_revenue_with_pooled_extras,
    profit.delivered_revenue_with_extras,
    profit.picked_up_profit,
    profit.delivered_profit,
    profit.profit_by_period,
    profit.profit_summary,
)

# Return an estimate from a sketch or a fitted model.
ESTIMATION_JOBS = (
    audience.active_customers,
    trips.delivery_percentiles,
    changes.popular_customizations,
    delivery_time.courier_adjusted_minutes,
    delivery_time.predict_delivery_minutes,
    cancellation.predict_cancellation,
    demand.forecast_hourly_demand,
    lapses.predict_lapsing_customers,
    suggestions.recommend_products,
    tastes.customer_segments,
    uplift.membership_causal_uplift,
)

# Incrementally update a stored result as new data arrives.
STREAMING_JOBS = (
    dispatches.merge_dispatch_updates,
    history.dispatch_history,
    customer_totals.refresh_customer_totals,
    kitchen.stream_hourly_volume,
    kitchen.stream_topping_usage,
    revenue.stream_delivered_revenue,
    rewards.stream_loyalty_points,
    corrections.stream_dispatch_state,
    corrections.stream_courier_success,
    shifts.stream_courier_shifts,
)

JOBS = {
    job.__name__: job
    for job in (
        *REPORT_JOBS,
        *PREPARATION_JOBS,
        *ANALYSIS_JOBS,
        *ESTIMATION_JOBS,
        *STREAMING_JOBS,
    )
}
