"""A small hand-made month of shop facts and categories covering the edge cases.

The shops and figures are made up for the tests. Covered: a mid-month and an
earlier-month row that the period filter drops, two fact rows and two countries
for one shop, top order values exactly on a band edge, ties broken by revenue, a
shop in two categories, a one-member category, a rate of exactly 0.125 %, NULL,
'null' and missing categories, NULL revenue, no transactions, and a listed shop
without facts.
"""

import datetime as dt
from decimal import Decimal

from shoplens.sources import schemas

PERIOD = "2023-09-01"

FACTS = [
    ("a.example", "2023-09-01", "600.00", 6, 400),
    ("a.example", "2023-09-01", "400.00", 4, 600),
    ("a.example", "2023-08-01", "9999.00", 1, 1),
    ("a.example", "2023-09-15", "9999.00", 1, 1),
    ("b.example", "2023-09-01", "200.00", 16, 500),
    ("c.example", "2023-09-01", "400.00", 16, 1000),
    ("d.example", "2023-09-01", "100.00", 1, 800),
    ("e.example", "2023-09-01", "1234.50", 50, 2000),
    ("f.example", "2023-09-01", None, 3, 100),
    ("g.example", "2023-09-01", "0.00", 0, 50),
]

CATEGORIES = [
    ("a.example", "Books", "US"),
    ("a.example", "Books", "DE"),
    ("b.example", "Books", "US"),
    ("c.example", "Books", "US"),
    ("c.example", "Toys", "US"),
    ("d.example", "Books", "UK"),
    ("e.example", None, "US"),
    ("f.example", "null", "US"),
    ("z.example", "Books", "US"),
]


def facts_df(spark, rows=FACTS):
    data = [
        (d, dt.date.fromisoformat(day), Decimal(rev) if rev is not None else None, t, s, "file-1",
         dt.datetime(2023, 10, 2))
        for d, day, rev, t, s in rows
    ]
    return spark.createDataFrame(data, schemas.FACTS)


def categories_df(spark, rows=CATEGORIES):
    return spark.createDataFrame(rows, schemas.CATEGORIES)
