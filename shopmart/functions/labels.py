"""Business labels as column expressions.

In each chain the first matching rule wins and a NULL comparison falls
through to the next rule.  Thresholds are parameters with the shop's
defaults.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Allowed label values, in rule order.
ORDER_VALUE_TIERS = ("high", "medium", "low")
CUSTOMER_SEGMENTS = ("VIP", "Regular", "New", "Prospect")
ACTIVITY_STATUSES = ("Active", "At Risk", "Dormant", "Churned", "Never Ordered")
PRODUCT_PERFORMANCE = ("Top Performer", "Good Performer", "Low Performer", "No Sales")


def order_value_tier(net_total: Column, high: str = "100", medium: str = "50") -> Column:
    """'high' from ``high``, 'medium' from ``medium``, else 'low' (NULL too)."""
    return (
        F.when(net_total >= F.lit(Decimal(high)), "high")
        .when(net_total >= F.lit(Decimal(medium)), "medium")
        .otherwise("low")
    )


def customer_segment(
    lifetime_value: Column,
    total_orders: Column,
    vip_value: str = "200",
    vip_orders: int = 3,
    regular_value: str = "100",
    regular_orders: int = 2,
) -> Column:
    """VIP, Regular (value and count both), New (one order) or Prospect."""
    return (
        F.when((lifetime_value >= F.lit(Decimal(vip_value))) & (total_orders >= vip_orders), "VIP")
        .when(
            (lifetime_value >= F.lit(Decimal(regular_value))) & (total_orders >= regular_orders),
            "Regular",
        )
        .when(total_orders == 1, "New")
        .otherwise("Prospect")
    )


def activity_status(
    days_since_last_order: Column, active: int = 30, at_risk: int = 90, dormant: int = 180
) -> Column:
    """Active (negatives too), At Risk, Dormant, Churned; NULL is Never Ordered."""
    return (
        F.when(days_since_last_order <= active, "Active")
        .when(days_since_last_order <= at_risk, "At Risk")
        .when(days_since_last_order <= dormant, "Dormant")
        .when(days_since_last_order > dormant, "Churned")
        .otherwise("Never Ordered")
    )


def product_performance(total_revenue: Column, top: str = "200", good: str = "100") -> Column:
    """Top, Good or Low Performer by revenue; no positive revenue is No Sales."""
    return (
        F.when(total_revenue >= F.lit(Decimal(top)), "Top Performer")
        .when(total_revenue >= F.lit(Decimal(good)), "Good Performer")
        .when(total_revenue > 0, "Low Performer")
        .otherwise("No Sales")
    )
