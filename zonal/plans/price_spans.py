"""Median prices for any span of months, answered from small monthly summaries instead of sale lines."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Prices kept of each district and month, at even steps of rank. A median is off by less than one rank in this many, whatever the span.
POINTS = 200


def monthly_prices(sales: DataFrame) -> DataFrame:
    """One summary per district and month (``mois``, its first day): number of sale lines and prices from lowest to highest."""
    ranks = [(i + 0.5) / POINTS for i in range(POINTS)]
    return sales.groupBy("arrondissement", F.trunc("date_mutation", "month").alias("mois")).agg(
        F.count("*").alias("nb_ventes"), F.percentile_approx("prix_m2", ranks, 20 * POINTS).alias("prix"))


def price_medians_by_span(summaries: DataFrame) -> DataFrame:
    """Number of sale lines and approximate median price of each district, for every span of months that holds a line of it.

    Spans lie between the first and the last month of the whole table. A district is answered in one task, from its monthly
    summaries alone: each of their prices stands for an equal part of the month's lines.
    """
    first, last = summaries.agg(F.min("mois"), F.max("mois")).first()
    months = [] if first is None else pd.date_range(first, last, freq="MS").date.tolist()

    def answer(district: pd.DataFrame) -> pd.DataFrame:
        lines, month = np.zeros(len(months), np.int64), [months.index(m) for m in district["mois"]]
        lines[month] = district["nb_ventes"]
        price, place = np.unique(np.concatenate(district["prix"].to_list()), return_inverse=True)
        weight = np.zeros((len(months) + 1, len(price)))
        np.add.at(weight, (np.repeat(month, POINTS) + 1, place), np.repeat(district["nb_ventes"].to_numpy() / POINTS, POINTS))
        below = weight.cumsum(axis=0).cumsum(axis=1)  # lines up to each month and price
        rows = []
        for a in range(len(months)):
            counts = lines[a:].cumsum()
            reached = below[a + 1:] - below[a] >= counts[:, None] / 2 - 1e-6
            rows += [(months[a], months[a + i], n, price[at]) for i, (n, at) in enumerate(zip(counts.tolist(), reached.argmax(axis=1))) if n]
        found = pd.DataFrame(rows, columns=["debut", "fin", "nb_ventes", "prix_m2_median"])
        return found.assign(arrondissement=district["arrondissement"].iloc[0])

    return summaries.groupBy("arrondissement").applyInPandas(
        answer, "arrondissement int, debut date, fin date, nb_ventes long, prix_m2_median double")
