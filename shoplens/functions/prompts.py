"""Prompt texts for the text model, rendered as Spark column expressions.

Both prompts ask for about 100 words on one shop's performance in the named month,
allow figures to be left out, and ask for one single line of text without bullet
points. The peer prompt compares the shop with its category; the standalone prompt,
for shops without a usable category, quotes only the shop's own figures and never
mentions a category. Fields are the display strings of the profile; a missing field
is rendered as empty text, so a prompt is never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shoplens.functions.dates import month_label

# The profile fields a prompt may quote, in the order the prompt features list them.
PROMPT_FIELDS = (
    "domain", "category", "revenue", "binned_conv_rate", "binned_aov", "sessions",
    "cat_median_revenue", "top_cat_revenue_domain", "cat_high_revenue",
    "cat_percentile_90_conv_rate", "cat_percentile_10_conv_rate",
    "cat_percentile_90_aov", "cat_percentile_10_aov",
    "cat_high_sessions", "top_cat_sessions_domain", "cat_median_sessions",
)

TASK = (
    "You write for shop owners who know their trade but not their numbers. "
    "Sum up how %1$s did in %2$s in about 100 words. Pick the figures that say most and leave out the rest. "
    "Answer in one single line of running text; no bullet points. "
)

PEER_TEMPLATE = TASK + (
    "Peers are the shops of the category %3$s. "
    "Visits: %14$s here, %17$s at the median shop, %16$s at the busiest one (%15$s). "
    "Share of visits that end in an order: %8$s%% here; one shop in ten stays under %10$s%% and one in ten is above %9$s%%. "
    "Spent per order: $%11$s here; the lowest tenth of peers is under $%13$s, the highest tenth above $%12$s. "
    "Turnover: $%4$s here against $%5$s at the median shop and $%7$s at the leader, %6$s."
)

STANDALONE_TEMPLATE = TASK + (
    "There are no peers to compare it with, so judge the figures by themselves. "
    "Visits: %6$s. Share of visits that end in an order: %4$s%%. Spent per order: $%5$s. Turnover: $%3$s."
)


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def peer_prompt(period: Column) -> Column:
    return F.format_string(
        PEER_TEMPLATE,
        _text("domain"), month_label(period), _text("category"), _text("revenue"),
        _text("cat_median_revenue"), _text("top_cat_revenue_domain"), _text("cat_high_revenue"),
        _text("binned_conv_rate"), _text("cat_percentile_90_conv_rate"), _text("cat_percentile_10_conv_rate"),
        _text("binned_aov"), _text("cat_percentile_90_aov"), _text("cat_percentile_10_aov"),
        _text("sessions"), _text("top_cat_sessions_domain"), _text("cat_high_sessions"),
        _text("cat_median_sessions"),
    )


def standalone_prompt(period: Column) -> Column:
    return F.format_string(
        STANDALONE_TEMPLATE,
        _text("domain"), month_label(period), _text("revenue"), _text("binned_conv_rate"),
        _text("binned_aov"), _text("sessions"),
    )


def prompt_for_route(period: Column) -> Column:
    return F.when(F.col("route") == "peer", peer_prompt(period)).otherwise(standalone_prompt(period))
