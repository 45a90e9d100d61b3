"""Checks of generated texts before they are published: the shops they name, and every reason to hold one back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.replies import finish_reason, reply_text
from shoplens.operators import descriptions as D
from shoplens.operators.review import quoted_figures, repeated_texts, shop_name
from shoplens.session import materialized


def known_shops(facts: DataFrame, categories: DataFrame) -> DataFrame:
    """(name, measured): every shop of both tables, and whether it has facts; spellings of one domain count once."""
    measured = facts.select("domain").distinct().withColumn("measured", F.lit(True))
    listed = categories.select("domain").distinct().withColumn("measured", F.lit(False))
    names = measured.union(listed).where("domain IS NOT NULL").select(shop_name(F.col("domain")).alias("name"), "measured")
    return names.groupBy("name").agg(F.max("measured").alias("measured"))


def named_shops(texts: DataFrame, leaders: DataFrame, shops: DataFrame) -> DataFrame:
    """The shops that each text names, and how they relate to the text's own shop.

    A name is a run of letters, digits, points and hyphens with a point inside, whose ending is that of
    a measured shop ("end.Then" is none, unless shops end in ".then"). ``relation`` is 'self', 'leader'
    (a category leader that the prompt gave), 'other' (any other known shop) or 'unknown'.

    ``leaders`` has the top_cat_revenue_domain and top_cat_sessions_domain of each (period, domain,
    category), ``shops`` comes from ``known_shops``.
    """
    shops = materialized(shops)
    ending = F.substring_index("name", ".", -1)
    endings = materialized(shops.where("measured AND contains(name, '.')").select(ending.alias("ending")).distinct())
    runs = F.regexp_extract_all("description", F.lit("[A-Za-z0-9.-]+"), F.lit(0))
    names = F.transform(runs, lambda run: shop_name(F.regexp_replace(run, r"\A[.-]+|[.-]+\z", "")))
    keys = ["period", "domain", "category"]
    found = texts.select(*keys, F.explode(F.array_distinct(names)).alias("name")).where("contains(name, '.')")
    found = found.withColumn("ending", ending).join(endings, "ending", "left_semi")

    given = leaders.where("category IS NOT NULL").select(
        *keys, F.array(shop_name(F.col("top_cat_revenue_domain")), shop_name(F.col("top_cat_sessions_domain"))).alias("leaders")
    )
    found = found.join(given, keys, "left").join(shops, "name", "left")
    relation = (
        F.when(F.col("name") == shop_name(F.col("domain")), "self").when(F.array_contains("leaders", F.col("name")), "leader")
        .when(F.col("measured").isNotNull(), "other").otherwise("unknown")
    )
    return found.select(*keys, "name", relation.alias("relation"))


def held_back(log: DataFrame, texts: DataFrame, profiles: DataFrame, shops: DataFrame) -> DataFrame:
    """(period, domain, category, reasons): each text with all reasons not to publish it, in alphabetical order.

    - category: it speaks of a category though its shop has none, or the other way round
    - cut: the model stopped at its length limit
    - figures: it quotes a figure that its prompt didn't give
    - lines: it has more than one line
    - names: it names a shop that its prompt didn't give
    - short: it has 50 characters or fewer
    - similar: another text of the month says nearly the same

    ``texts`` are the latest usable descriptions of the stored results ``log``, ``profiles`` the display
    profiles of their months. All reasons are gathered by one grouping, in which NULLs are equal.
    """
    keys = ["period", "domain", "category"]

    def because(reason: str, rows: DataFrame) -> DataFrame:
        return rows.select(*keys, F.lit(reason).alias("reason"))

    replies = log.where("status = 'ok'").select(
        *keys, "finished_at", reply_text(F.col("response")).alias("description"), finish_reason(F.col("response")).alias("finish")
    )
    # Both sides of the union hold the same keys, so no null-safe join is needed.
    same = [*keys, "finished_at", "description"]
    ends = replies.select(*same, (F.col("finish") == "length").alias("cut"), F.lit(False).alias("latest"))
    ends = ends.union(texts.select(*same, F.lit(False), F.lit(True))).groupBy(*same).agg(F.max("cut").alias("cut"), F.max("latest").alias("latest"))

    found = [
        texts.select(*keys, F.lit(None).cast("string").alias("reason")),
        because("category", texts.where(D.wrong_mention())),
        because("cut", ends.where("cut AND latest")),
        because("figures", quoted_figures(texts, profiles).where("NOT supported")),
        because("lines", texts.where(F.col("description").rlike("[\n\r]"))),
        because("names", named_shops(texts, profiles, shops).where("relation IN ('other', 'unknown')")),
        because("short", texts.where(D.too_short())),
        because("similar", repeated_texts(texts)),
    ]
    together = found[0]
    for rows in found[1:]:
        together = together.union(rows)
    return together.groupBy(*keys).agg(F.array_sort(F.collect_set("reason")).alias("reasons"))
